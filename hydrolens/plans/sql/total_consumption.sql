-- Total consumption of the readings at 2025-05-20 08:00 UTC, null as 0.
SELECT CAST(COALESCE(SUM(COALESCE(consumption, 0)), 0) AS BIGINT) AS total
FROM meter_readings WHERE ts = TIMESTAMPTZ '2025-05-20 08:00:00+00'
