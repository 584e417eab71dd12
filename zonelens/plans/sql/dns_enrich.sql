WITH cells AS (
    SELECT query_name AS domain, query_type, IF(stdout IS NULL, NULL, coalesce(cell, '')) AS cell
    FROM ({{latest_lookups}})
    LEFT JOIN (
        SELECT lookup_id, string_agg(value, ' | ' ORDER BY value_no) AS cell FROM ({{dns_answer_parse}}) GROUP BY ALL
    ) USING (lookup_id)
    WHERE query_type IN ('A', 'AAAA', 'CNAME', 'MX', 'NS', 'TXT', 'SRV', 'SOA')
), pointers AS (
    SELECT query_name AS domain, string_agg(reverse_name, ' | ' ORDER BY address_no, name_no) AS reverse_names
    FROM ({{reverse_name_join}})
    GROUP BY ALL
)
SELECT domain,
       max(cell) FILTER (query_type = 'A') AS nslookupa, max(cell) FILTER (query_type = 'AAAA') AS nslookupaaaa,
       max(cell) FILTER (query_type = 'CNAME') AS nslookupcname, max(cell) FILTER (query_type = 'MX') AS nslookupmx,
       max(cell) FILTER (query_type = 'NS') AS nslookupns, max(cell) FILTER (query_type = 'TXT') AS nslookuptxt,
       max(cell) FILTER (query_type = 'SRV') AS nslookupsrv, max(cell) FILTER (query_type = 'SOA') AS nslookupsoa,
       coalesce(max(reverse_names), '') AS nslookupptr, max(dmarc) AS nslookuptxt_dmarc,
       count(*) FILTER (cell IS NULL)::int AS failed_lookups
FROM cells LEFT JOIN pointers USING (domain) LEFT JOIN ({{dmarc_records}}) USING (domain)
WHERE domain IN (SELECT domain FROM ({{listed}}))
GROUP BY domain
