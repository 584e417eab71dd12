WITH listed_rules AS (
    SELECT domain, unnest(result.violations) AS entry, true AS violated FROM ({{current_scans}})
    UNION ALL
    SELECT domain, unnest(list_concat(result.passes, result.incomplete)), false FROM ({{current_scans}})
)
SELECT tag, count(DISTINCT domain) AS checked_sites,
       checked_sites - count(DISTINCT domain) FILTER (violated) AS clean_sites,
       clean_sites / checked_sites AS clean_share
FROM (SELECT domain, violated, unnest(entry.tags) AS tag FROM listed_rules)
WHERE tag IS NOT NULL
GROUP BY tag
