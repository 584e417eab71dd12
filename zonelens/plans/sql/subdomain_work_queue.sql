SELECT domain, batch_index AS batch_no,
       row_number() OVER (PARTITION BY batch_index ORDER BY NOT ends_with(domain, '.nl'), domain) AS position
FROM ({{first_entries}})
WHERE domain NOT IN (SELECT domain FROM subdomain_runs)
