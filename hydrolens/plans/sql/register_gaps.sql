-- Readings whose consumption differs from the change of the register since the previous reading.
WITH r AS (
  SELECT meter_id, ts, register, consumption,
         lag(ts) OVER (PARTITION BY meter_id ORDER BY ts) AS prev_ts,
         lag(register) OVER (PARTITION BY meter_id ORDER BY ts) AS prev_register
  FROM meter_readings
)
SELECT meter_id, ts, prev_ts, prev_register, register, consumption,
       CAST(register AS BIGINT) - prev_register - consumption AS gap
FROM r
WHERE prev_register IS NOT NULL AND consumption IS NOT NULL AND CAST(register AS BIGINT) - prev_register <> consumption
