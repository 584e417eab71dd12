WITH dates AS (
    SELECT request_id,
           max(event_date) FILTER (action = 'registration') AS registration_date,
           max(event_date) FILTER (action = 'last changed') AS last_changed_date,
           max(event_date) FILTER (action = 'last update of RDAP database') AS last_update_rdap_date
    FROM ({{response_events}})
    GROUP BY ALL
), people AS (
    SELECT request_id,
           max(name) FILTER (role = 'registrant') AS registrant_name,
           max(email) FILTER (role = 'registrant') AS registrant_email,
           max(name) FILTER (role = 'administrative') AS admin_name,
           max(email) FILTER (role = 'administrative') AS admin_email,
           max(name) FILTER (role = 'technical') AS tech_name,
           max(email) FILTER (role = 'technical') AS tech_email,
           max(name) FILTER (role = 'registrar') AS registrar_name,
           max(street) FILTER (role = 'registrar') AS registrar_addr,
           max(city) FILTER (role = 'registrar') AS registrar_city,
           max(region) FILTER (role = 'registrar') AS registrar_region,
           max(postal_code) FILTER (role = 'registrar') AS registrar_postalcode,
           max(country) FILTER (role = 'registrar') AS registrar_country,
           max(name) FILTER (role = 'reseller') AS reseller_name
    FROM ({{response_contacts}})
    GROUP BY ALL
), texts AS (
    SELECT request_id, requested_at, domain, doc,
           doc ->> 'ldhName' AS ldh_name,
           array_to_string(json_extract_string(doc, '$.status[*]'), ',') AS status,
           dates.* EXCLUDE (request_id), people.* EXCLUDE (request_id),
           array_to_string([coalesce(s ->> 'ldhName', '') FOR s IN json_extract(doc, '$.nameservers[*]')], ',')
               AS nameservers
    FROM ({{good_responses}}) LEFT JOIN dates USING (request_id) LEFT JOIN people USING (request_id)
)
SELECT request_id, requested_at, domain, coalesce(COLUMNS(* EXCLUDE (request_id, requested_at, domain, doc)), ''),
       coalesce(json_extract(doc, '$.secureDNS.delegationSigned')::varchar = 'true', false) AS delegation_signed
FROM texts
