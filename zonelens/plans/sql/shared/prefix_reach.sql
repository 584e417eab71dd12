WITH RECURSIVE edges AS MATERIALIZED (SELECT DISTINCT domain, page_url, href FROM ({{scoped_links}}) WHERE has_prefix),
reach(domain, url, depth) USING KEY (domain, url) AS (
    SELECT DISTINCT domain, 'https://' || domain, 0 FROM page_links
    UNION ALL
    SELECT DISTINCT e.domain, e.href, r.depth + 1
    FROM reach r JOIN edges e ON e.domain = r.domain AND e.page_url = r.url
    ANTI JOIN recurring.reach seen ON seen.domain = e.domain AND seen.url = e.href
)
SELECT * FROM reach
