SELECT coalesce(t, '') AS tld, coalesce(n, '') AS registrar_name, coalesce(c, '') AS registrar_country,
       count(*) AS row_count, count(DISTINCT domain) AS site_count
FROM (SELECT domain, tld AS t, registrar_name AS n, registrar_country AS c FROM catalog_rows)
GROUP BY CUBE (t, n, c)
HAVING count(*) > 0 AND (grouping(t) = 1 OR t <> '') AND (grouping(n) = 1 OR n <> '') AND (grouping(c) = 1 OR c <> '')
