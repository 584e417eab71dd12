SELECT * FROM (SELECT * REPLACE (trim(domain, {{white_space}}) AS domain) FROM catalog_rows)
WHERE domain <> ''
QUALIFY row_no = max(row_no) OVER (PARTITION BY domain)
