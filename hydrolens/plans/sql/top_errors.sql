-- The five most frequent non-empty error types at 2025-05-20 08:00 UTC.
SELECT error_type, COUNT(*) AS errors FROM iot_errors
WHERE ts = TIMESTAMPTZ '2025-05-20 08:00:00+00' AND error_type <> ''
GROUP BY error_type ORDER BY errors DESC, error_type LIMIT 5
