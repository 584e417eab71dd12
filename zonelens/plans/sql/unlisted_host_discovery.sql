WITH hosts AS (
    SELECT target AS host, count(DISTINCT domain) AS linking_sites, count(*) AS links, min(fetched_at) AS first_seen
    FROM ({{scoped_links}})
    WHERE target IS NOT NULL
    GROUP BY ALL
), suffixes AS (
    SELECT host, unnest([array_to_string(labels[n:], '.') FOR n IN range(1, len(labels))]) AS suffix
    FROM (SELECT host, string_split('www.' || host, '.') AS labels FROM hosts)
)
SELECT * FROM hosts
WHERE host NOT IN (SELECT host FROM suffixes WHERE suffix IN (SELECT lower(domain) FROM ({{entries}})))
