SELECT substr(query_name, 8) AS domain,
       CASE WHEN stdout IS NOT NULL THEN coalesce(array_to_string(
           [trim(rtrim(string_split(line, 'text = "')[2], '"'), {{white_space}})
            FOR line IN regexp_split_to_array(stdout, '\r\n|\r|\n')
            IF contains(line, chr(9)) AND contains(line, 'text = "')], ' | '), '') END AS dmarc,
       error
FROM ({{latest_lookups}})
WHERE query_type = 'TXT' AND starts_with(query_name, '_dmarc.')
