-- Consumption per stored zone at 2025-05-20 08:00 UTC through each contract's meter list.
WITH bridge AS (
  SELECT c.contract_id, c.zone, u.meter_id
  FROM service_contracts c, UNNEST(c.meters) AS u(meter_id)
)
SELECT b.zone, CAST(SUM(COALESCE(r.consumption, 0)) AS BIGINT) AS total
FROM bridge b JOIN meter_readings r ON r.meter_id = b.meter_id
WHERE r.ts = TIMESTAMPTZ '2025-05-20 08:00:00+00'
GROUP BY b.zone
