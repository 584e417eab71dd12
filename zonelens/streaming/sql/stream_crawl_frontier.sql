SELECT found.domain, href AS url, min(fetched_at) AS first_seen
FROM ({{scoped_links}}) found
ANTI JOIN page_links loaded ON loaded.domain = found.domain AND loaded.page_url = found.href
WHERE on_site
GROUP BY ALL
