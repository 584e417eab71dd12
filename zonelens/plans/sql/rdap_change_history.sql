WITH marked AS (
    SELECT *, [status, registrar_name, nameservers] IS DISTINCT FROM
              lag([status, registrar_name, nameservers]) OVER (PARTITION BY domain ORDER BY requested_at, request_id)
              AS changed
    FROM ({{flat_responses}})
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY domain ORDER BY requested_at, request_id)::int AS version
    FROM marked
)
SELECT domain, version, status, registrar_name, nameservers, min(requested_at) AS valid_from,
       lead(min(requested_at)) OVER (PARTITION BY domain ORDER BY version) AS valid_to, count(*) AS responses
FROM numbered
GROUP BY domain, version, status, registrar_name, nameservers
