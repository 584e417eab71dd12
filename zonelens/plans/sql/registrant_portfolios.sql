SELECT email, count(*) AS domains, count(DISTINCT tld) AS tlds, min(domain) AS first_domain
FROM (SELECT *, lower(trim(registrant_email, {{white_space}})) AS email FROM ({{current_records}}))
WHERE email <> ''
GROUP BY email
HAVING count(*) >= 2
