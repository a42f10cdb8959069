-- Fault records per stored reading per (zone, UTC day); a meter counts once in
-- each zone whose contracts list it; rate NULL on days without readings.
WITH z AS (SELECT DISTINCT c.zone, u.meter_id FROM service_contracts c, UNNEST(c.meters) AS u(meter_id)),
r AS (SELECT meter_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS n FROM meter_readings GROUP BY 1, 2),
e AS (SELECT meter_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS n FROM iot_errors GROUP BY 1, 2),
m AS (
  SELECT coalesce(r.meter_id, e.meter_id) AS meter_id, coalesce(r.day, e.day) AS day,
         coalesce(r.n, 0) AS readings, coalesce(e.n, 0) AS errors
  FROM r FULL JOIN e ON r.meter_id = e.meter_id AND r.day = e.day
)
SELECT z.zone, m.day, CAST(SUM(m.readings) AS BIGINT) AS readings, CAST(SUM(m.errors) AS BIGINT) AS errors,
       CASE WHEN SUM(m.readings) > 0 THEN SUM(m.errors) / SUM(m.readings) END AS rate
FROM m JOIN z ON z.meter_id = m.meter_id
GROUP BY z.zone, m.day
