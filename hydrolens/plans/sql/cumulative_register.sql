-- Running consumption per meter in time order, from zero.
SELECT meter_id, ts, CAST(SUM(COALESCE(consumption, 0)) OVER (PARTITION BY meter_id ORDER BY ts
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running
FROM meter_readings
