WITH moves AS (
    SELECT saved.registrar_name AS from_registrar, fresh.registrar_name AS to_registrar, count(*) AS domains
    FROM ({{last_catalog_rows}}) saved JOIN ({{current_records}}) fresh USING (domain)
    WHERE saved.registrar_name <> '' AND fresh.registrar_name <> '' AND saved.registrar_name <> fresh.registrar_name
    GROUP BY ALL
)
SELECT moves.*, moves.domains - coalesce(back.domains, 0) AS net_domains
FROM moves LEFT JOIN moves back ON back.from_registrar = moves.to_registrar AND back.to_registrar = moves.from_registrar
