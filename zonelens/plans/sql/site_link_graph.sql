SELECT source, target, count(*) AS links, count(DISTINCT page_url) AS linking_pages, count(DISTINCT href) AS target_urls
FROM ({{scoped_links}})
WHERE source <> target
GROUP BY ALL
