WITH batched AS (
    SELECT line_no, (row_number() OVER (ORDER BY line_no) - 1) // 100 + 1 AS batch_no,
           domain IN (SELECT domain FROM subdomain_runs) AS done
    FROM ({{entries}})
)
SELECT batch_no, min(line_no) AS first_line_no, max(line_no) AS last_line_no, count(*) AS line_count,
       count(*) FILTER (done) AS done_count, bool_and(done) AS finished,
       bool_and(bool_and(done)) OVER (ORDER BY batch_no) AS under_mark
FROM batched
GROUP BY batch_no
