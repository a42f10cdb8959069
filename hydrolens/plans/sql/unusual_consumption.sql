-- Readings above five times the median of their meter's readings at the same hour, with ten or more of them.
SELECT meter_id, ts, consumption, usual, peers FROM (
  SELECT *, median(consumption) OVER w AS usual, COUNT(*) OVER w AS peers
  FROM (SELECT *, hour(ts AT TIME ZONE 'UTC') AS h FROM meter_readings WHERE consumption IS NOT NULL)
  WINDOW w AS (PARTITION BY meter_id, h)
) WHERE peers >= 10 AND consumption > 5 * usual
