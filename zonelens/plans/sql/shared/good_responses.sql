SELECT DISTINCT request_id, requested_at, domain, try_cast(body AS JSON) AS doc
FROM rdap_responses
WHERE http_status = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT'
