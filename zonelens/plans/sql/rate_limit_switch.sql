SELECT *, limited_before >= 15 AS use_proxy
FROM (
    SELECT request_id, count(*) FILTER (http_status = 429) OVER earlier AS limited_before
    FROM (SELECT DISTINCT request_id, requested_at, http_status FROM rdap_responses)
    WINDOW earlier AS (ORDER BY requested_at, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
