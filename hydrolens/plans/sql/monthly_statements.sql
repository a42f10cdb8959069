-- Monthly sums per contract and zone; each reading belongs to its meter's latest assignment.
WITH owned AS (
  SELECT r.*, CASE WHEN a.contract_id IS NOT NULL THEN a.contract_id END AS owner,
         CASE WHEN a.contract_id IS NOT NULL THEN a.zone END AS owner_zone
  FROM meter_readings r ASOF LEFT JOIN meter_assignments a ON r.meter_id = a.meter_id AND r.ts >= a.assigned_at
)
SELECT CAST(date_trunc('month', o.ts AT TIME ZONE 'UTC') AS DATE) AS month, o.owner AS contract_id, o.owner_zone AS zone,
       any_value(CASE WHEN c.name = '' THEN c.company ELSE c.name END) AS holder,
       COUNT(DISTINCT o.meter_id) AS meters, COUNT(*) AS readings,
       CAST(SUM(COALESCE(o.consumption, 0)) AS BIGINT) AS consumption, SUM(COALESCE(o.charge_usd, 0)) AS charges
FROM owned o LEFT JOIN service_contracts c ON c.contract_id = o.owner
GROUP BY 1, 2, 3
