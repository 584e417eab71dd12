WITH answers AS MATERIALIZED ({{current_values}})
SELECT a.query_name, a.value_no AS address_no, a.value AS address, coalesce(p.value_no, 0) AS name_no,
       p.value AS reverse_name
FROM answers a LEFT JOIN answers p ON p.query_type = 'PTR' AND p.query_name = a.value
WHERE a.query_type = 'A'
