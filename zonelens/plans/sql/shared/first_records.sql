SELECT * FROM ({{flat_responses}})
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY requested_at, request_id) = 1
