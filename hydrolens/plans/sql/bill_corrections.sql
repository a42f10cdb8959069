-- Bills of May 2025 from the stored readings against those from the loaded ones.
WITH loaded AS ({load_readings}
), was AS (
  SELECT meter_id, ts, SUM(COALESCE(consumption, 0)) AS c, SUM(COALESCE(charge_usd, 0)) AS m FROM meter_readings GROUP BY 1, 2
), due AS (
  SELECT meter_id, ts, SUM(COALESCE(consumption, 0)) AS c, SUM(COALESCE(charge_usd, 0)) AS m FROM loaded GROUP BY 1, 2
), r AS (
  SELECT meter_id, ts, was.c AS c0, was.m AS m0, due.c AS c1, due.m AS m1 FROM was FULL JOIN due USING (meter_id, ts)
  WHERE strftime(ts AT TIME ZONE 'UTC', '%Y-%m') = '2025-05'
), o AS (
  SELECT r.*, a.contract_id, CASE WHEN a.contract_id IS NOT NULL THEN a.zone END AS zone
  FROM r ASOF LEFT JOIN meter_assignments a ON r.meter_id = a.meter_id AND r.ts >= a.assigned_at
)
SELECT contract_id, zone, COUNT(*) FILTER (c0 IS NULL) AS added, COUNT(*) FILTER (c0 <> c1 OR m0 <> m1) AS changed,
       COALESCE(SUM(c0), 0), COALESCE(SUM(c1), 0), COALESCE(SUM(m0), 0), COALESCE(SUM(m1), 0)
FROM o GROUP BY 1, 2 HAVING added + changed > 0
