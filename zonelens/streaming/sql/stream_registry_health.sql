SELECT registry, date_trunc('hour', requested_at) AS window_start, count(*) AS requests,
       count(*) FILTER (http_status = 200) AS answered, count(*) FILTER (http_status = 429) AS limited,
       requests - answered - limited AS failed, avg(elapsed_ms) AS mean_elapsed_ms
FROM (SELECT DISTINCT * FROM rdap_responses)
GROUP BY registry, window_start
