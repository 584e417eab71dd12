WITH answers AS (
    SELECT regexp_replace(lower(trim(query_name, {{white_space}})), '\.$', '') AS host,
           regexp_replace(stdout, 'Server:[^\r\n]*[\r\n]\s*Address:[^\r\n]*|Address:[^\r\n#]*#', '', 'g') AS answer,
           regexp_matches(answer, ': (NXDOMAIN|Non-existent domain)\b') AS missing
    FROM dns_lookups
    WHERE query_type IN ('A', 'AAAA') AND stdout IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY host, query_type ORDER BY looked_up_at DESC, lookup_id DESC) = 1
), hosts AS (
    SELECT host,
           CASE WHEN bool_or(NOT missing AND regexp_matches(answer, '(Address:|has AAAA address)[ \t]*[0-9A-Fa-f:]'))
                THEN 'resolves' WHEN bool_or(missing) THEN 'dangling' END AS certain,
           CASE WHEN bool_or(regexp_matches(answer, ': (SERVFAIL|REFUSED|FORMERR|NOTIMP|Server failed)\b|timed out'))
                THEN 'server_failure' WHEN count(*) = 2 THEN 'no_address' END AS doubtful
    FROM answers
    GROUP BY host
)
SELECT name, final_name,
       IF(loops, 'loops', coalesce(target.certain, own.certain, target.doubtful, own.doubtful, 'unchecked')) AS state
FROM ({{cname_chain_resolve}})
LEFT JOIN hosts target ON target.host = final_name
LEFT JOIN hosts own ON own.host = name
