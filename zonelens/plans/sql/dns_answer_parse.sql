WITH markers(query_type, marker) AS (
    VALUES ('A', 'Address:'), ('AAAA', 'Address:'), ('CNAME', 'canonical name = '), ('MX', 'mail exchanger = '),
           ('NS', 'nameserver = '), ('TXT', 'text = "'), ('SRV', 'mail addr = '), ('SOA', 'serial = '), ('PTR', 'Name:')
), answer_lines AS (
    SELECT lookup_id, query_name, query_type, marker, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT DISTINCT *, regexp_split_to_array(stdout, '\r\n|\r|\n') AS lines FROM dns_lookups)
    JOIN markers USING (query_type)
), marked AS (
    SELECT *, substr(line, strpos(line, marker) + length(marker)) AS rest FROM answer_lines WHERE contains(line, marker)
), trimmed AS (
    SELECT *, trim(IF(query_type = 'TXT', regexp_extract(rest, '^(.*)"', 1), rest), {{white_space}}) AS value
    FROM marked
)
SELECT lookup_id, query_name, query_type, row_number() OVER (PARTITION BY lookup_id ORDER BY line_no)::int AS value_no,
       value
FROM trimmed
WHERE value <> '' AND NOT (query_type IN ('A', 'AAAA', 'PTR') AND (value LIKE '127.0.0.1%' OR value LIKE '127.0.0.53%'))
