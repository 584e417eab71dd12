SELECT domain, count(*) AS links,
       count(*) FILTER (on_site AND has_prefix) AS both_tests,
       count(*) FILTER (on_site AND NOT has_prefix) AS host_only,
       count(*) FILTER (has_prefix AND NOT on_site) AS prefix_only,
       count(*) FILTER (NOT (on_site OR has_prefix) AND regexp_matches(href, '^https?://')) AS external,
       count(*) FILTER (NOT regexp_matches(coalesce(href, ''), '^https?://')) AS other
FROM ({{scoped_links}})
GROUP BY domain
