SELECT domain, tool, ran_at, host
FROM (SELECT *, regexp_replace(lower(unnest(lines)), '\.$', '') AS host FROM ({{run_lines}}))
WHERE ends_with(host, '.' || lower(domain)) AND length(host) > length(lower(domain)) + 1
