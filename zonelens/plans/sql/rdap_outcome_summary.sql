WITH requests AS (
    SELECT DISTINCT *, request_id IN (SELECT request_id FROM ({{good_responses}})) AS good FROM rdap_responses
), judged AS (
    SELECT registry, domain,
           CASE WHEN bool_or(good) OVER earlier THEN 'already_done' WHEN good THEN 'saved'
                WHEN http_status = 200 THEN 'bad_body' WHEN http_status = 429 THEN 'rate_limited'
                WHEN http_status IS NULL THEN 'no_reply' ELSE 'http_error' END AS outcome
    FROM requests
    WINDOW earlier AS (
        PARTITION BY domain ORDER BY requested_at, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT registry, outcome, count(*) AS requests, count(DISTINCT domain) AS domains FROM judged GROUP BY ALL
