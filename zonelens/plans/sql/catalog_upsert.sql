SELECT domain, coalesce(fresh.status, saved.status) AS status,
       coalesce(fresh.registrar_name, saved.registrar_name) AS registrar_name,
       coalesce(fresh.nameservers, saved.nameservers) AS nameservers,
       CASE WHEN saved.row_no IS NULL THEN 'inserted' WHEN fresh.request_id IS NULL THEN 'kept'
            WHEN fresh.status = coalesce(saved.status, '') AND fresh.registrar_name = coalesce(saved.registrar_name, '')
             AND fresh.nameservers = coalesce(saved.nameservers, '') THEN 'unchanged'
            ELSE 'updated' END AS action
FROM ({{last_catalog_rows}}) saved FULL JOIN ({{current_records}}) fresh USING (domain)
