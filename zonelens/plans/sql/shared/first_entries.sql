SELECT domain, line_no, (row_number() OVER (ORDER BY line_no) - 1) // 50000 AS batch_index
FROM ({{entries}})
QUALIFY line_no = min(line_no) OVER (PARTITION BY domain)
