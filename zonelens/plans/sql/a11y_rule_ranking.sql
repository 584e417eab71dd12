WITH listed_rules AS (
    SELECT domain, unnest(result.violations) AS entry, true AS violated FROM ({{current_scans}})
    UNION ALL
    SELECT domain, unnest(list_concat(result.passes, result.incomplete)), false FROM ({{current_scans}})
), counted AS (
    SELECT entry.rule_id AS rule_id, count(DISTINCT domain) AS checked_sites,
           count(DISTINCT domain) FILTER (violated) AS violating_sites,
           violating_sites / checked_sites AS violation_rate,
           coalesce(sum(entry.node_count) FILTER (violated), 0)::bigint AS violating_nodes
    FROM listed_rules
    WHERE entry.rule_id IS NOT NULL
    GROUP BY entry.rule_id
)
SELECT *, rank() OVER (ORDER BY violating_sites DESC)::int AS rank FROM counted
