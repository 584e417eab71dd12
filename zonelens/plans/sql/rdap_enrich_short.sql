SELECT domain, row_number() OVER (ORDER BY NOT ends_with(domain, '.nl'), line_no) AS position,
       wide.* EXCLUDE (
           domain, registrar_addr, registrar_city, registrar_region, registrar_postalcode, registrar_country
       )
FROM ({{rdap_enrich}}) wide JOIN ({{listed}}) USING (domain)
