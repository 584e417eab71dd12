WITH RECURSIVE edges AS MATERIALIZED (SELECT DISTINCT domain, page_url, href FROM ({{scoped_links}}) WHERE on_site),
reach(domain, page_url, depth) USING KEY (domain, page_url) AS (
    SELECT DISTINCT domain, 'https://' || domain || unnest(['', '/']), 0 FROM page_links
    UNION ALL
    SELECT DISTINCT e.domain, e.href, r.depth + 1
    FROM reach r JOIN edges e ON e.domain = r.domain AND e.page_url = r.page_url
    ANTI JOIN recurring.reach seen ON seen.domain = e.domain AND seen.page_url = e.href
)
SELECT DISTINCT domain, page_url, depth, IF(depth IS NULL, 'unreachable', 'too_deep') AS reason
FROM page_links LEFT JOIN reach USING (domain, page_url)
WHERE depth IS NULL OR depth > 5
