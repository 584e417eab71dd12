WITH candidates AS (
    SELECT trim(domain, {{white_space}}) AS domain, tld, 'existing' AS origin, row_no AS source_no FROM catalog_rows
    UNION ALL
    SELECT domain, tld, 'appended', line_no FROM ({{entries}})
)
SELECT * FROM candidates
WHERE domain <> ''
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY origin = 'appended', source_no) = 1
