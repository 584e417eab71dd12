WITH entities AS (
    SELECT request_id, unnest(items) AS entity, generate_subscripts(items, 1) AS entity_no
    FROM (SELECT request_id, json_extract(doc, '$.entities[*]') AS items FROM ({{good_responses}}))
), with_role AS (
    SELECT request_id, entity_no, json_extract(entity, '$.vcardArray[1][*]') AS card,
           [r FOR r IN ['registrant', 'administrative', 'technical', 'registrar', 'reseller']
            IF list_contains(json_extract_string(entity, '$.roles[*]'), r)][1] AS role
    FROM entities
), winners AS (
    SELECT *, count(*) OVER (PARTITION BY request_id, role)::int AS entity_count,
           [json_extract(item, '$[3][*]') FOR item IN card
            IF (item ->> 0) = 'adr' AND json_array_length(item, '$[3]') >= 7][-1] AS raw_address
    FROM with_role
    WHERE role IS NOT NULL
    QUALIFY entity_no = max(entity_no) OVER (PARTITION BY request_id, role)
), addressed AS (
    SELECT *, [CASE json_type(part) WHEN 'ARRAY' THEN array_to_string(json_extract_string(part, '$[*]'), ',')
               ELSE json_extract_string(part, '$') END FOR part IN raw_address] AS address
    FROM winners
)
SELECT request_id, role, entity_count,
       coalesce([item ->> 3 FOR item IN card IF (item ->> 0) = 'fn'][-1], '') AS name,
       coalesce([item ->> 3 FOR item IN card IF (item ->> 0) = 'email'][-1], '') AS email,
       coalesce(address[3], '') AS street, coalesce(address[4], '') AS city, coalesce(address[5], '') AS region,
       coalesce(address[6], '') AS postal_code, coalesce(address[7], '') AS country
FROM addressed
