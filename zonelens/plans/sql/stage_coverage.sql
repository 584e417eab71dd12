WITH flags AS (
    SELECT tld,
           domain IN (SELECT domain FROM rdap_responses WHERE http_status = 200) AS rdap,
           domain IN (SELECT domain FROM subdomain_runs WHERE exit_code = 0) AS subdomains,
           domain IN (SELECT query_name FROM dns_lookups WHERE stdout IS NOT NULL) AS dns,
           domain IN (SELECT domain FROM spider_logs WHERE NOT timed_out) AS spider,
           domain IN (SELECT domain FROM a11y_attempts WHERE result IS NOT NULL) AS a11y
    FROM ({{listed}})
)
SELECT tld, count(*) AS listed, count(*) FILTER (rdap) AS rdap_done, count(*) FILTER (subdomains) AS subdomains_done,
       count(*) FILTER (dns) AS dns_done, count(*) FILTER (spider) AS pages_done, count(*) FILTER (a11y) AS a11y_done,
       count(*) FILTER (rdap AND subdomains AND dns AND spider AND a11y) AS all_done,
       count(*) FILTER (NOT (rdap OR subdomains OR dns OR spider OR a11y)) AS untouched
FROM flags
GROUP BY tld
