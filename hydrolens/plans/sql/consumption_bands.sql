-- Gauge band of every reading: low under 50, high over 100, normal between.
SELECT meter_id, ts, CASE WHEN consumption < 50 THEN 'low' WHEN consumption > 100 THEN 'high'
                          WHEN consumption IS NOT NULL THEN 'normal' END AS band
FROM meter_readings
