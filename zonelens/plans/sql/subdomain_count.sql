WITH yields AS (
    SELECT domain, tool, len(lines) AS found, list_position(['assetfinder', 'subfinder', 'amass', 'dnsx'], tool) AS turn
    FROM ({{run_lines}})
    QUALIFY row_number() OVER (PARTITION BY domain, tool ORDER BY ran_at DESC, run_id DESC) = 1
)
SELECT domain, arg_min(tool, turn) FILTER (found > 0 AND turn > 0) AS tool,
       coalesce(arg_min(found, turn) FILTER (found > 0 AND turn > 0), 0) AS subdomain_count
FROM yields
WHERE domain IN (SELECT domain FROM ({{listed}}))
GROUP BY domain
