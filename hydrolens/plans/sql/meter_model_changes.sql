-- Readings whose model differs from the meter's previous reading with a
-- non-blank model (time order), with the previous time and both models.
WITH k AS (
  SELECT meter_id, ts, model,
         LAG(ts) OVER (PARTITION BY meter_id ORDER BY ts) AS prev_ts,
         LAG(model) OVER (PARTITION BY meter_id ORDER BY ts) AS prev_model
  FROM meter_readings WHERE model IS NOT NULL AND model <> ''
)
SELECT meter_id, ts, prev_ts, prev_model AS old_model, model AS new_model
FROM k WHERE prev_model IS NOT NULL AND model <> prev_model
