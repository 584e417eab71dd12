SELECT *, row_number() OVER (PARTITION BY batch_no ORDER BY tier, line_no) AS position
FROM (
    SELECT domain, line_no, batch_index + 1 AS batch_no,
           CASE WHEN regexp_full_match(domain, '[^.]+\.nl') THEN 0 WHEN domain LIKE '_%.nl' THEN 1 ELSE 2 END AS tier
    FROM ({{first_entries}})
    WHERE domain NOT IN (SELECT query_name FROM dns_lookups)
)
