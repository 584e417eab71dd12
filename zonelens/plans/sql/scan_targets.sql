SELECT *, regexp_matches(scan_url, '^https?://') AS has_scheme
FROM (
    SELECT domain, (row_number() OVER (ORDER BY line_no) - 1) // 5000 + 1 AS batch_no,
           'https://' || domain AS crawl_url, IF(domain LIKE 'http%', domain, 'http://' || domain) AS scan_url
    FROM ({{listed}})
)
