-- Meters whose register equals the previous reading's register at least once.
WITH r AS (
  SELECT meter_id, ts, register, lag(register) OVER (PARTITION BY meter_id ORDER BY ts) AS prev FROM meter_readings
)
SELECT meter_id, COUNT(*) AS readings, COUNT(*) FILTER (WHERE register = prev) AS flat,
       MAX(ts) FILTER (WHERE prev IS NOT NULL AND register <> prev) AS last_change
FROM r GROUP BY meter_id HAVING COUNT(*) FILTER (WHERE register = prev) > 0
