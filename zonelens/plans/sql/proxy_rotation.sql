SELECT *, (turn % 3)::int AS route
FROM (SELECT DISTINCT request_id, dense_rank() OVER (ORDER BY requested_at, request_id) - 1 AS turn FROM rdap_responses)
