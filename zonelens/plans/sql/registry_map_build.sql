WITH newest AS (
    SELECT json_extract(try_cast(body AS JSON), '$.services[*]') AS items
    FROM registry_bootstrap
    WHERE json_type(try_cast(body AS JSON), '$.services') = 'ARRAY'
    ORDER BY fetched_at DESC, fetch_id DESC
    LIMIT 1
), services AS (
    SELECT service_no, json_extract_string(service, '$[0][*]') AS tlds, service ->> '$[1][0]' AS rdap
    FROM (SELECT unnest(items) AS service, generate_subscripts(items, 1) AS service_no FROM newest)
    WHERE json_array_length(service) = 2 AND json_type(service, '$[*][*]') <@ ['VARCHAR', 'NULL']
)
SELECT row_number() OVER (ORDER BY service_no, tld_no)::int AS entry_no, tld, rdap
FROM (SELECT service_no, rdap, unnest(tlds) AS tld, generate_subscripts(tlds, 1) AS tld_no FROM services)
WHERE rdap IS NOT NULL AND tld IS NOT NULL
