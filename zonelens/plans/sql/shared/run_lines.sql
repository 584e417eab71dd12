SELECT run_id, ran_at, domain, tool, exit_code,
       CASE WHEN exit_code = 0 AND stdout IS NOT NULL
            THEN [line FOR line IN [trim(raw, {{white_space}}) FOR raw IN regexp_split_to_array(stdout, '\r\n|\r|\n')]
                  IF line <> '']
            ELSE [] END AS lines
FROM (SELECT DISTINCT * FROM subdomain_runs)
