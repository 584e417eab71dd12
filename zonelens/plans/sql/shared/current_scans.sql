SELECT domain, result FROM a11y_attempts WHERE result IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY started_at DESC, attempt_id DESC) = 1
