SELECT scan_id, domain, attempt_no,
       IF(result IS NULL, NULL, coalesce(len(result.passes), 0)) AS pass_count,
       IF(result IS NULL, NULL, coalesce(len(result.violations), 0)) AS violation_count,
       IF(result IS NULL, NULL, coalesce(len(result.incomplete), 0)) AS incomplete_count,
       IF(result IS NULL, '❌', '✅') AS a11y_status, IF(result IS NULL, error, '') AS error
FROM a11y_attempts
QUALIFY row_number() OVER (
    PARTITION BY scan_id, domain
    ORDER BY result IS NULL, IF(result IS NULL, -attempt_no, attempt_no), IF(result IS NULL, -attempt_id, attempt_id)
) = 1 AND (result IS NOT NULL OR attempt_no >= 2)
