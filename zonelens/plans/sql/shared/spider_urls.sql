SELECT run_id, ran_at, domain, timed_out,
       coalesce(list_distinct(regexp_extract_all(log_text, regexp_escape('https://' || domain) || '[^ \n]*')), [])
           AS urls
FROM spider_logs
