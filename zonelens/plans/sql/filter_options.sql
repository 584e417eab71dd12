SELECT *, row_number() OVER (PARTITION BY filter_name ORDER BY value) AS position
FROM (
    SELECT 'tld' AS filter_name, tld AS value FROM catalog_rows
    UNION SELECT 'registrar_name', registrar_name FROM catalog_rows
    UNION SELECT 'registrar_country', registrar_country FROM catalog_rows
)
WHERE value <> ''
