SELECT *, row_number() OVER (PARTITION BY domain ORDER BY depth, url)::int AS position
FROM ({{prefix_reach}})
QUALIFY position <= 300
