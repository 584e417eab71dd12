SELECT domain, least(count(*), 300) AS pages_count, count(*) > 300 AS capped FROM ({{prefix_reach}}) GROUP BY domain
