WITH needed AS (
    SELECT domain, probe, IF(probe = 'DMARC', '_dmarc.' || domain, domain) AS query_name,
           IF(probe = 'DMARC', 'TXT', probe) AS query_type
    FROM (
        SELECT domain, unnest(['A', 'AAAA', 'CNAME', 'MX', 'NS', 'TXT', 'SRV', 'SOA', 'DMARC']) AS probe
        FROM ({{listed}})
    )
)
SELECT domain, probe, query_name, query_type, count(DISTINCT lookup_id) AS failed_attempts
FROM needed LEFT JOIN dns_lookups USING (query_name, query_type)
GROUP BY ALL
HAVING count(stdout) = 0
