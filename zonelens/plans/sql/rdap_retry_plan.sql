SELECT domain, registry, count(DISTINCT request_id) OVER (PARTITION BY domain) AS attempts,
       CASE WHEN http_status = 200 THEN 'bad_body' WHEN http_status = 429 THEN 'rate_limited'
            WHEN http_status IS NULL THEN 'no_reply' ELSE 'http_error' END AS last_outcome,
       IF(http_status = 404, NULL, requested_at + to_hours(1 << least(attempts - 1, 7))) AS retry_at
FROM rdap_responses
WHERE domain NOT IN (SELECT domain FROM ({{good_responses}}))
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY requested_at DESC, request_id DESC) = 1
