-- Distinct meters with an error at 2025-05-20 08:00 UTC.
SELECT CAST(COUNT(DISTINCT meter_id) AS BIGINT) AS meters
FROM iot_errors WHERE ts = TIMESTAMPTZ '2025-05-20 08:00:00+00'
