SELECT *
FROM (
    SELECT domain, count, tld, rdap, rdap_link FROM ({{linked_entries}})
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY entry_no) = 1
)
JOIN ({{rdap_enrich}}) USING (domain)
LEFT JOIN (SELECT domain, subdomain_count FROM ({{subdomain_count}})) USING (domain)
LEFT JOIN (SELECT * EXCLUDE (failed_lookups) FROM ({{dns_enrich}})) USING (domain)
LEFT JOIN (SELECT domain, pages_count FROM ({{spider_page_count}})) USING (domain)
LEFT JOIN (
    SELECT * EXCLUDE (scan_id, attempt_no) FROM ({{accessibility_results}})
    QUALIFY scan_id = max(scan_id) OVER (PARTITION BY domain)
) USING (domain)
