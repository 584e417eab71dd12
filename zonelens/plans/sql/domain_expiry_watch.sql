SELECT domain, registrar_name, requested_at AS checked_at, event_time AS expires_at,
       (event_time::date - requested_at::date)::int AS days_left
FROM ({{current_records}}) JOIN ({{rdap_event_dates}}) USING (domain)
WHERE action = 'expiration' AND days_left <= 90
