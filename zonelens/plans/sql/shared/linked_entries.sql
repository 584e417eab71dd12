SELECT line_no, domain, count, tld, rdap, coalesce(rtrim(rdap, '/') || '/domain/' || domain, '') AS rdap_link, entry_no
FROM ({{list_tld_counts}}) LEFT JOIN ({{registry_map_build}}) USING (tld)
