WITH answered AS (
    SELECT query_name, coalesce(records, []) AS records
    FROM ({{latest_lookups}})
    LEFT JOIN (SELECT lookup_id, list(lower(value)) AS records FROM ({{dns_answer_parse}}) GROUP BY ALL)
    USING (lookup_id)
    WHERE query_type = 'TXT' AND stdout IS NOT NULL
), policies AS (
    SELECT query_name,
           [[tag[3:] FOR tag IN tags IF tag LIKE 'p=%'][1]
            FOR tags IN [string_split(replace(text, ' ', ''), ';') FOR text IN records]
            IF tags[1] = 'v=dmarc1'] AS stated
    FROM answered
), posture AS (
    SELECT own.query_name AS domain,
           len([text FOR text IN own.records IF text = 'v=spf1' OR text LIKE 'v=spf1 %'])::int AS spf_records,
           CASE WHEN stated IS NULL THEN 'unknown' WHEN len(stated) = 0 THEN 'missing'
                WHEN len(stated) = 1 AND stated[1] IN ('none', 'quarantine', 'reject') THEN stated[1]
                ELSE 'invalid' END AS dmarc_policy
    FROM answered own LEFT JOIN policies ON policies.query_name = '_dmarc.' || own.query_name
    WHERE NOT starts_with(own.query_name, '_dmarc.')
)
SELECT *, spf_records = 1 AND dmarc_policy IN ('quarantine', 'reject') AS protected FROM posture
