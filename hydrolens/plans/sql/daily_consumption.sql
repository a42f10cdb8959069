-- Consumption per UTC day over all stored readings.
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, CAST(SUM(COALESCE(consumption, 0)) AS BIGINT) AS total
FROM meter_readings GROUP BY 1
