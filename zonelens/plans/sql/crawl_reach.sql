WITH RECURSIVE edges AS MATERIALIZED (SELECT DISTINCT domain, page_url, href FROM ({{scoped_links}}) WHERE on_site),
walks(domain, url, depth) AS (
    SELECT DISTINCT domain, 'https://' || domain || '/', 0 FROM page_links
    UNION
    SELECT e.domain, e.href, w.depth + 1 FROM walks w JOIN edges e ON e.domain = w.domain AND e.page_url = w.url
    WHERE w.depth < 5
)
SELECT domain, url, min(depth) AS depth FROM walks GROUP BY ALL
