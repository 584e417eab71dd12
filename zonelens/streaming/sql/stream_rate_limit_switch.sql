SELECT registry, count(*) AS requests, count(*) FILTER (http_status = 429) AS limited,
       (list(request_id ORDER BY requested_at, request_id) FILTER (http_status = 429))[15] AS switch_request_id,
       (list(requested_at ORDER BY requested_at, request_id) FILTER (http_status = 429))[15] AS switched_at
FROM (SELECT DISTINCT * FROM rdap_responses)
GROUP BY registry
