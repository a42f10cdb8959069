-- Slots 00:00, 08:00, 16:00 UTC from 2025-05-01 to 2025-05-30 for listed meters, from their install date.
WITH listed AS (SELECT DISTINCT u.meter_id FROM service_contracts c, UNNEST(c.meters) AS u(meter_id)),
inst AS (SELECT meter_id, MIN(installed_on) AS installed_on FROM meter_readings GROUP BY meter_id),
days AS (SELECT CAST(d AS DATE) AS day FROM UNNEST(generate_series(DATE '2025-05-01', DATE '2025-05-30', INTERVAL 1 DAY)) AS t(d)),
hours AS (SELECT * FROM (VALUES (0), (8), (16)) AS h(h))
SELECT l.meter_id, (CAST(days.day AS TIMESTAMP) + hours.h * INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS ts
FROM listed l JOIN inst USING (meter_id), days, hours
WHERE days.day >= inst.installed_on
