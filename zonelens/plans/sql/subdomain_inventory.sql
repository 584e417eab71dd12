SELECT domain, host, string_agg(DISTINCT tool, ',' ORDER BY tool) AS tools, min(ran_at) AS first_seen,
       max(ran_at) AS last_seen
FROM ({{found_hosts}})
GROUP BY ALL
