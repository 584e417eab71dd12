SELECT domain, request_id, requested_at, status, registrar_name, nameservers FROM ({{first_records}})
