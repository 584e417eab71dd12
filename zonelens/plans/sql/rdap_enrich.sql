SELECT * EXCLUDE (request_id, requested_at) FROM ({{first_records}}) WHERE domain IN (SELECT domain FROM ({{listed}}))
