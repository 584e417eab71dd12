WITH guesses AS (
    SELECT domain, unnest(['www', 'mail', 'ftp', 'ns1', 'ns2', 'webmail', 'blog', 'cpanel']) AS prefix
    FROM (
        SELECT domain FROM subdomain_runs
        EXCEPT
        SELECT domain FROM ({{run_lines}}) WHERE tool IN ('assetfinder', 'subfinder', 'amass') AND len(lines) > 0
    )
), answers AS (
    SELECT query_name, lookup_id IN (SELECT lookup_id FROM ({{dns_answer_parse}})) AS resolves
    FROM ({{latest_lookups}})
    WHERE query_type = 'A' AND stdout IS NOT NULL
)
SELECT domain, prefix, prefix || '.' || domain AS host, resolves
FROM guesses LEFT JOIN answers ON query_name = prefix || '.' || domain
