SELECT * EXCLUDE (row_no) REPLACE (try_cast(pages_count AS bigint) AS pages_count), row_no,
       count(*) OVER (PARTITION BY domain) AS finished_rows
FROM (SELECT * REPLACE (trim(pages_count, {{white_space}}) AS pages_count) FROM catalog_rows) saved
WHERE domain <> '' AND regexp_full_match(saved.pages_count, '[+-]?[0-9]{1,18}')
QUALIFY row_no = max(row_no) OVER (PARTITION BY domain)
