SELECT query_name, lookup_id, looked_up_at, coalesce(addresses, '') AS addresses
FROM dns_lookups
LEFT JOIN (
    SELECT lookup_id, string_agg(value, ' | ' ORDER BY value_no) AS addresses FROM ({{dns_answer_parse}}) GROUP BY ALL
) USING (lookup_id)
WHERE query_type = 'A' AND stdout IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY query_name ORDER BY looked_up_at DESC, lookup_id DESC) = 1
