-- Mean consumption per reading at 2025-05-20 08:00 UTC, null as 0, two decimals.
SELECT COALESCE(ROUND(AVG(COALESCE(consumption, 0)), 2), 0) AS average
FROM meter_readings WHERE ts = TIMESTAMPTZ '2025-05-20 08:00:00+00'
