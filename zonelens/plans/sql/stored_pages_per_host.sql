WITH hosted AS (
    SELECT url, regexp_extract(lower(url), '^https?://([^/?#:]*)', 1) AS host
    FROM (SELECT trim(url, {{white_space}}) AS url FROM pages)
), hosts AS (
    SELECT host, regexp_extract(host, '\.([^.]*)$', 1) AS tld, count(DISTINCT url) AS pages_count
    FROM hosted
    WHERE host <> ''
    GROUP BY host
)
SELECT *, count(*) OVER (PARTITION BY tld) AS site_count FROM hosts
