-- Linear tariff from 16.74 at 0 to 145.98 at 1300, rounded half up to cents and clamped.
SELECT meter_id, ts, consumption,
       CASE WHEN consumption IS NULL THEN NULL ELSE
         CAST(least(greatest(round(16.74 + CAST(consumption AS DECIMAL(18,6)) * 129.24 / 1300, 2), 16.74), 145.98) AS DECIMAL(12,2)) END AS charge
FROM meter_readings
