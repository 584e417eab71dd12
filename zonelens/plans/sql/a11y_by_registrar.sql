WITH sites AS (
    SELECT domain, coalesce(registrar_name, '') AS registrar_name, coalesce(len(result.violations), 0) AS violations,
           len([v FOR v IN result.violations IF v.impact = 'critical']) > 0 AS critical
    FROM ({{current_scans}}) LEFT JOIN ({{current_records}}) USING (domain)
)
SELECT registrar_name, count(*) AS sites, count(*) FILTER (violations = 0) AS clean_sites,
       count(*) FILTER (critical) AS critical_sites, avg(violations) AS mean_violations,
       first(domain ORDER BY violations DESC, domain) AS worst_domain
FROM sites
GROUP BY registrar_name
