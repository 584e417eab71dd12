WITH effort AS (
    SELECT tool, count(*) AS runs, count(*) FILTER (exit_code IS DISTINCT FROM 0) AS failed_runs,
           sum(len(lines))::bigint AS lines
    FROM ({{run_lines}})
    GROUP BY tool
), found AS (
    SELECT tool, count(*) OVER (PARTITION BY domain, host) AS finders
    FROM (SELECT DISTINCT tool, domain, host FROM ({{found_hosts}}))
)
SELECT effort.*, count(finders) AS findings, count(*) FILTER (finders = 1) AS sole_findings
FROM effort LEFT JOIN found USING (tool)
GROUP BY ALL
