SELECT domain, tld, min(line_no) AS line_no FROM ({{entries}}) GROUP BY ALL
