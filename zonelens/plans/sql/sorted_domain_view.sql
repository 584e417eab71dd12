SELECT domain, ends_with(domain, '.nl') AS is_nl,
       row_number() OVER (ORDER BY ends_with(domain, '.nl') DESC, domain) AS position
FROM ({{listed}})
