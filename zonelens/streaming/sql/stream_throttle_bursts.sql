WITH marked AS (
    SELECT *, requested_at > lag(requested_at) OVER (PARTITION BY registry ORDER BY requested_at) + INTERVAL 5 MINUTE
              AS after_pause
    FROM (SELECT DISTINCT * FROM rdap_responses WHERE http_status = 429)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY registry ORDER BY requested_at) AS burst FROM marked
)
SELECT registry, min(requested_at) AS first_at, max(requested_at) AS last_at, count(*) AS requests,
       count(DISTINCT domain) AS domains
FROM numbered
GROUP BY registry, burst
