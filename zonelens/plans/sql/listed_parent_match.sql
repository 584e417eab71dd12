WITH known AS (SELECT DISTINCT lower(domain) AS domain FROM ({{entries}})),
suffixes AS (
    SELECT domain, unnest([array_to_string(labels[n:], '.') FOR n IN range(2, len(labels))]) AS ancestor
    FROM (SELECT domain, string_split(domain, '.') AS labels FROM known)
)
SELECT domain, arg_max(ancestor, length(ancestor)) AS parent, arg_min(ancestor, length(ancestor)) AS root,
       (len(string_split(domain, '.')) - min(len(string_split(ancestor, '.'))))::int AS levels
FROM suffixes
WHERE ancestor IN (SELECT domain FROM known)
GROUP BY domain
