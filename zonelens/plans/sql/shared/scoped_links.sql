SELECT DISTINCT *,
       coalesce(starts_with(href, 'https://' || domain), false) AS has_prefix,
       coalesce(list_bool_or([starts_with(href || '/', 'http://' || domain || mark)
                              OR starts_with(href || '/', 'https://' || domain || mark) FOR mark IN ['/', '?', '#']]),
                false) AS on_site,
       regexp_replace(lower(domain), '^www\.', '') AS source,
       nullif(regexp_replace(lower(regexp_extract(href, '^https?://([^/?#:]*)', 1)), '^www\.', ''), '') AS target
FROM page_links
