WITH RECURSIVE answers AS (
    SELECT regexp_replace(lower(trim(query_name, {{white_space}})), '\.$', '') AS name, looked_up_at, lookup_id,
           regexp_replace(
               lower(trim(regexp_extract(stdout, 'canonical name = ([^\r\n]*)', 1), {{white_space}})), '\.$', ''
           ) AS target
    FROM dns_lookups
    WHERE query_type = 'CNAME'
), aliases AS MATERIALIZED (
    SELECT name, target FROM answers
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY looked_up_at DESC, lookup_id DESC) = 1 AND target <> ''
), visited(name, target) AS (
    SELECT name, target FROM aliases
    UNION
    SELECT visited.name, aliases.target FROM visited JOIN aliases ON aliases.name = visited.target
), ends AS (
    SELECT name, max(target) FILTER (target NOT IN (SELECT name FROM aliases)) AS final_name, count(*)::int AS steps
    FROM visited
    GROUP BY name
)
SELECT name, final_name, IF(final_name IS NULL, NULL, steps) AS hops, final_name IS NULL AS loops FROM ends
