SELECT line_no, domain, regexp_extract(domain, '\.([^.]*)$', 1) AS tld
FROM (SELECT line_no, trim(line, {{white_space}}) AS domain FROM domain_lines)
WHERE domain <> ''
