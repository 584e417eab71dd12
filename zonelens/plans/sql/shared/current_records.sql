SELECT *, regexp_extract(domain, '\.([^.]*)$', 1) AS tld FROM ({{flat_responses}})
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY requested_at DESC, request_id DESC) = 1
