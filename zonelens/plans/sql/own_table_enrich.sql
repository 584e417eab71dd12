WITH domain_lines AS (
    SELECT row_no AS line_no, domain AS line FROM catalog_rows WHERE domain IS NOT NULL
), scans AS (
    SELECT * FROM ({{accessibility_results}}) WHERE domain <> ''
    QUALIFY scan_id = max(scan_id) OVER (PARTITION BY domain)
)
SELECT own.* REPLACE (
           coalesce(r.status, own.status) AS status,
           coalesce(r.registration_date, own.registration_date) AS registration_date,
           coalesce(r.registrar_name, own.registrar_name) AS registrar_name,
           coalesce(r.registrar_country, own.registrar_country) AS registrar_country,
           coalesce(r.nameservers, own.nameservers) AS nameservers,
           CASE r.delegation_signed WHEN true THEN 'True' WHEN false THEN 'False'
                ELSE own.delegation_signed END AS delegation_signed,
           coalesce(s.subdomain_count::varchar, own.subdomain_count) AS subdomain_count,
           IF(d.domain IS NULL, own.nslookupa, d.nslookupa) AS nslookupa,
           IF(d.domain IS NULL, own.nslookupmx, d.nslookupmx) AS nslookupmx,
           IF(d.domain IS NULL, own.nslookuptxt, d.nslookuptxt) AS nslookuptxt
       ),
       r.* EXCLUDE (domain, status, registration_date, registrar_name, registrar_country, nameservers,
                    delegation_signed),
       d.* EXCLUDE (domain, nslookupa, nslookupmx, nslookuptxt, failed_lookups),
       scans.* EXCLUDE (domain, scan_id, attempt_no)
FROM catalog_rows own
LEFT JOIN ({{rdap_enrich}}) r ON r.domain = trim(own.domain, {{white_space}})
LEFT JOIN ({{subdomain_count}}) s ON s.domain = trim(own.domain, {{white_space}})
LEFT JOIN ({{dns_enrich}}) d ON d.domain = trim(own.domain, {{white_space}})
LEFT JOIN scans ON scans.domain = trim(own.domain, {{white_space}})
