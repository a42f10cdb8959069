-- Stored readings of meters no contract lists, per meter.
SELECT meter_id, COUNT(*) AS readings, CAST(SUM(COALESCE(consumption, 0)) AS BIGINT) AS total, MIN(ts) AS first_ts, MAX(ts) AS last_ts
FROM meter_readings
WHERE meter_id NOT IN (SELECT u.meter_id FROM service_contracts c, UNNEST(c.meters) AS u(meter_id) WHERE u.meter_id IS NOT NULL)
GROUP BY meter_id
