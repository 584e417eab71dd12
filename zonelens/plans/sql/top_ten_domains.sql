SELECT position::int AS position, domain FROM ({{sorted_domain_view}}) WHERE position <= 10
