SELECT * FROM ({{dns_answer_parse}}) WHERE lookup_id IN (SELECT lookup_id FROM ({{latest_lookups}}))
