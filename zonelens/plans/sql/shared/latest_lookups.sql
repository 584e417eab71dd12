SELECT * FROM dns_lookups
QUALIFY row_number() OVER (PARTITION BY query_name, query_type ORDER BY looked_up_at DESC, lookup_id DESC) = 1
