-- Each missing slot with its nearest readings and the register on the line between them.
WITH listed AS (SELECT DISTINCT u.meter_id FROM service_contracts c, UNNEST(c.meters) AS u(meter_id)),
inst AS (SELECT meter_id, MIN(installed_on) AS installed_on FROM meter_readings GROUP BY meter_id),
days AS (SELECT CAST(d AS DATE) AS day FROM UNNEST(generate_series(DATE '2025-05-01', DATE '2025-05-30', INTERVAL 1 DAY)) AS t(d)),
hours AS (SELECT * FROM (VALUES (0), (8), (16)) AS h(h)),
expected AS (
  SELECT l.meter_id, (CAST(days.day AS TIMESTAMP) + hours.h * INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS ts
  FROM listed l JOIN inst USING (meter_id), days, hours WHERE days.day >= inst.installed_on
), gaps AS (
  SELECT meter_id, ts FROM expected e
  WHERE NOT EXISTS (SELECT 1 FROM meter_readings r WHERE r.meter_id = e.meter_id AND r.ts = e.ts)
), near AS (
  SELECT g.meter_id, g.ts, a.ts AS t0, a.register AS r0, b.ts AS t1, b.register AS r1
  FROM gaps g ASOF LEFT JOIN meter_readings a ON a.meter_id = g.meter_id AND g.ts >= a.ts
  ASOF LEFT JOIN meter_readings b ON b.meter_id = g.meter_id AND g.ts <= b.ts
)
SELECT meter_id, ts, t0 AS before_ts, t1 AS after_ts,
       CASE WHEN r1 >= r0 THEN r0 + (r1 - r0) * (epoch(ts) - epoch(t0)) / (epoch(t1) - epoch(t0)) END AS register
FROM near
