SELECT tld, count(*) AS domains, min(domain) AS first_domain,
       lower(tld) IN (SELECT tld FROM ({{registry_map_build}})) AS fixable
FROM ({{listed}})
WHERE tld NOT IN (SELECT tld FROM ({{registry_map_build}}))
GROUP BY tld
