WITH answers AS (
    SELECT query_name, looked_up_at, lookup_id,
           coalesce(string_agg(DISTINCT value, ' | ' ORDER BY value), '') AS addresses
    FROM dns_lookups LEFT JOIN (SELECT lookup_id, value FROM ({{dns_answer_parse}})) USING (lookup_id)
    WHERE query_type = 'A' AND stdout IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *, lag(addresses) OVER (PARTITION BY query_name ORDER BY looked_up_at, lookup_id) AS earlier FROM answers
), numbered AS (
    SELECT *, count(*) FILTER (addresses IS DISTINCT FROM earlier)
              OVER (PARTITION BY query_name ORDER BY looked_up_at, lookup_id)::int AS version
    FROM marked
)
SELECT query_name, version, addresses, min(looked_up_at) AS valid_from,
       lead(min(looked_up_at)) OVER (PARTITION BY query_name ORDER BY version) AS valid_to, count(*) AS lookups
FROM numbered
GROUP BY query_name, version, addresses
