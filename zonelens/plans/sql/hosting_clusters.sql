WITH RECURSIVE hosted AS MATERIALIZED (
    SELECT DISTINCT query_name AS domain, min(query_name) OVER (PARTITION BY value) AS neighbour
    FROM ({{current_values}})
    WHERE query_type = 'A' AND query_name IN (SELECT domain FROM ({{listed}}))
), edges AS MATERIALIZED (
    SELECT domain, neighbour FROM hosted UNION SELECT neighbour, domain FROM hosted
), lowest(domain, cluster) USING KEY (domain) AS (
    SELECT DISTINCT domain, domain FROM hosted
    UNION ALL
    SELECT edges.neighbour, min(lowest.cluster)
    FROM lowest JOIN edges USING (domain) JOIN recurring.lowest known ON known.domain = edges.neighbour
    WHERE lowest.cluster < known.cluster
    GROUP BY edges.neighbour
)
SELECT domain, cluster, count(*) OVER (PARTITION BY cluster) AS cluster_size FROM lowest
