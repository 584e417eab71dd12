SELECT request_id, action, count(*)::int AS occurrences, arg_max(event_date, event_no) AS event_date
FROM (
    SELECT request_id, event_no, event ->> 'eventAction' AS action, coalesce(event ->> 'eventDate', '') AS event_date
    FROM (
        SELECT request_id, unnest(items) AS event, generate_subscripts(items, 1) AS event_no
        FROM (SELECT request_id, json_extract(doc, '$.events[*]') AS items FROM ({{good_responses}}))
    )
)
WHERE action IS NOT NULL
GROUP BY ALL
