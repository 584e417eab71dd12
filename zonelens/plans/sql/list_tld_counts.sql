SELECT line_no, domain, count(*) OVER () AS count, tld FROM ({{entries}})
