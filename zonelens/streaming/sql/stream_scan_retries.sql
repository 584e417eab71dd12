SELECT failure.attempt_id, failure.scan_id, failure.domain, retry.attempt_id AS retry_attempt_id,
       CASE WHEN retry.attempt_id IS NULL THEN 'pending' WHEN retry.result IS NULL THEN 'failed' ELSE 'recovered' END
           AS outcome
FROM a11y_attempts failure
LEFT JOIN a11y_attempts retry ON retry.scan_id = failure.scan_id AND retry.domain = failure.domain
                             AND retry.attempt_no = 2 AND retry.started_at >= failure.started_at
WHERE failure.attempt_no = 1 AND failure.result IS NULL
QUALIFY row_number() OVER (PARTITION BY failure.attempt_id ORDER BY retry.started_at, retry.attempt_id) = 1
