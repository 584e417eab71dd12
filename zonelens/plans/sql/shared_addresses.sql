SELECT value AS address, count(DISTINCT query_name) AS names_ever,
       count(DISTINCT query_name) FILTER (lookup_id IN (SELECT lookup_id FROM ({{latest_lookups}}))) AS names_now,
       min(looked_up_at) AS first_seen, max(looked_up_at) AS last_seen
FROM ({{dns_answer_parse}}) JOIN (SELECT lookup_id, looked_up_at FROM dns_lookups) USING (lookup_id)
WHERE query_type = 'A'
GROUP BY value
HAVING names_ever >= 2
