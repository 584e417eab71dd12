WITH batched AS (
    SELECT *, (row_number() OVER (ORDER BY line_no, entry_no) - 1) // 50000 + 1 AS batch_no FROM ({{linked_entries}})
), gated AS (
    SELECT * FROM batched WHERE rdap_link <> '' QUALIFY bool_or(tld = 'nl') OVER (PARTITION BY batch_no)
), due AS (
    SELECT * FROM gated
    WHERE domain NOT IN (SELECT domain FROM ({{good_responses}}))
    QUALIFY row_number() OVER (PARTITION BY rdap_link ORDER BY batch_no, tld <> 'nl', line_no, entry_no) = 1
)
SELECT rdap_link, domain, tld, line_no, batch_no,
       row_number() OVER (PARTITION BY batch_no ORDER BY tld <> 'nl', line_no, entry_no) AS position
FROM due
