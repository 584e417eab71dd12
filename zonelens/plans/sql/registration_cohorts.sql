SELECT tld, year, count(*) AS domains, avg(delegation_signed::int) AS signed_share,
       sum(count(*)) OVER (PARTITION BY tld ORDER BY year)::bigint AS running_domains
FROM (
    SELECT *, year(try_cast(regexp_extract(registration_date, '^\d{4}-\d\d-\d\d') AS date))::int AS year
    FROM ({{current_records}})
)
WHERE year >= 1
GROUP BY tld, year
