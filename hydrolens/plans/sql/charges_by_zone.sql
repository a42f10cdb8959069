-- Reading count and tariff total per zone over all history through meter lists.
WITH priced AS (
  SELECT meter_id, CASE WHEN consumption IS NULL THEN NULL ELSE
    CAST(least(greatest(round(16.74 + CAST(consumption AS DECIMAL(18,6)) * 129.24 / 1300, 2), 16.74), 145.98) AS DECIMAL(12,2)) END AS charge
  FROM meter_readings
)
SELECT c.zone, COUNT(*) AS readings, CAST(SUM(p.charge) AS DECIMAL(22,2)) AS charges
FROM service_contracts c, UNNEST(c.meters) AS u(meter_id)
JOIN priced p ON p.meter_id = u.meter_id
GROUP BY c.zone
