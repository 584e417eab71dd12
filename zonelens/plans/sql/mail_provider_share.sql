WITH exchangers AS (
    SELECT query_name, try_cast(split_part(value, ' ', 1) AS int) AS preference,
           regexp_replace(lower(split_part(value, ' ', 2)), '\.$', '') AS host
    FROM ({{current_values}})
    WHERE query_type = 'MX' AND regexp_full_match(value, '\d{1,5} [^ ]+')
), providers AS (
    SELECT CASE WHEN host = '' THEN '(none)' WHEN ends_with('.' || host, '.' || lower(query_name)) THEN '(self)'
                ELSE regexp_extract(host, '([^.]*\.)?[^.]*$') END AS provider
    FROM exchangers
    QUALIFY row_number() OVER (PARTITION BY query_name ORDER BY preference, host) = 1
)
SELECT provider, count(*) AS domains, count(*) / sum(count(*)) OVER () AS share FROM providers GROUP BY provider
