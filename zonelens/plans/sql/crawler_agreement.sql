WITH spider AS (
    SELECT domain, urls AS spidered FROM ({{spider_urls}}) WHERE NOT timed_out
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY ran_at DESC, run_id DESC) = 1
), browser AS (
    SELECT domain, coalesce(list(DISTINCT url) FILTER (starts_with(url, 'https://' || domain)), []) AS browsed
    FROM (SELECT domain, unnest([page_url, href]) AS url FROM page_links)
    GROUP BY domain
)
SELECT domain, len(spidered) AS spider_urls, len(browsed) AS browser_urls,
       len(list_intersect(spidered, browsed)) AS common_urls,
       common_urls / nullif(spider_urls + browser_urls - common_urls, 0) AS agreement
FROM spider JOIN browser USING (domain)
