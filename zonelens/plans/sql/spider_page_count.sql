WITH spidered AS (
    SELECT domain, IF(timed_out, 0, len(urls)) AS found FROM ({{spider_urls}})
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY ran_at DESC, run_id DESC) = 1
)
SELECT domain, coalesce(pages_count, found) AS pages_count, pages_count IS NOT NULL AS reused
FROM ({{listed}}) LEFT JOIN ({{catalog_compact}}) USING (domain) LEFT JOIN spidered USING (domain)
WHERE coalesce(pages_count, found) IS NOT NULL
