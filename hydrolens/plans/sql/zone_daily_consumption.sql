-- Consumption per (zone, UTC day) through meter lists.
SELECT c.zone, CAST(r.ts AT TIME ZONE 'UTC' AS DATE) AS day, CAST(SUM(COALESCE(r.consumption, 0)) AS BIGINT) AS total
FROM service_contracts c, UNNEST(c.meters) AS u(meter_id)
JOIN meter_readings r ON r.meter_id = u.meter_id
GROUP BY 1, 2
