SELECT domain, contacts.* EXCLUDE (request_id)
FROM ({{current_responses}}) JOIN ({{response_contacts}}) contacts USING (request_id)
