SELECT * FROM ({{good_responses}})
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY requested_at DESC, request_id DESC) = 1
