WITH scans AS (
    SELECT domain, scan_id, list_sort(list_distinct(coalesce([v.rule_id FOR v IN result.violations], []))) AS rules
    FROM a11y_attempts
    WHERE result IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY domain, scan_id ORDER BY attempt_no, attempt_id) = 1
), paired AS (
    SELECT *, lag(scan_id) OVER site AS previous_scan_id, lag(rules) OVER site AS earlier
    FROM scans
    WINDOW site AS (PARTITION BY domain ORDER BY scan_id)
)
SELECT domain, scan_id, previous_scan_id,
       coalesce(array_to_string([r FOR r IN rules IF NOT list_contains(earlier, r)], ','), '') AS introduced,
       coalesce(array_to_string([r FOR r IN earlier IF NOT list_contains(rules, r)], ','), '') AS resolved,
       len([r FOR r IN rules IF list_contains(earlier, r)])::int AS persisting
FROM paired
WHERE previous_scan_id IS NOT NULL
