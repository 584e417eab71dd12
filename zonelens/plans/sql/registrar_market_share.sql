SELECT tld, registrar_name, count(*) AS domains, count(*) FILTER (delegation_signed) AS signed_domains,
       count(*) / sum(count(*)) OVER (PARTITION BY tld) AS share,
       rank() OVER (PARTITION BY tld ORDER BY count(*) DESC)::int AS rank
FROM ({{current_records}})
WHERE registrar_name <> ''
GROUP BY tld, registrar_name
