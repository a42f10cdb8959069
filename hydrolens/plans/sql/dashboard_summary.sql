-- The four dashboard figures for every 8-hour slot from 2025-05-01 00:00 to 2025-06-05 16:00 UTC.
WITH slots AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2025-05-01 00:00:00+00', TIMESTAMPTZ '2025-06-05 16:00:00+00', INTERVAL 8 HOUR)) AS ts
), r AS (
  SELECT ts, SUM(COALESCE(consumption, 0)) AS total, COUNT(DISTINCT meter_id) AS meters,
         ROUND(AVG(COALESCE(consumption, 0)), 2) AS average
  FROM meter_readings GROUP BY ts
), e AS (
  SELECT ts, COUNT(DISTINCT meter_id) AS meters_with_errors FROM iot_errors GROUP BY ts
)
SELECT s.ts, CAST(COALESCE(r.total, 0) AS BIGINT) AS total, CAST(COALESCE(r.meters, 0) AS BIGINT) AS meters,
       CAST(COALESCE(e.meters_with_errors, 0) AS BIGINT) AS meters_with_errors, COALESCE(r.average, 0) AS average
FROM slots s LEFT JOIN r ON r.ts = s.ts LEFT JOIN e ON e.ts = s.ts
