-- Contracts and consumption at 2025-05-20 08:00 UTC per 0.01-degree cell.
WITH per_contract AS (
  SELECT c.contract_id, SUM(COALESCE(r.consumption, 0)) AS c
  FROM service_contracts c, UNNEST(c.meters) AS u(meter_id)
  JOIN meter_readings r ON r.meter_id = u.meter_id
  WHERE r.ts = TIMESTAMPTZ '2025-05-20 08:00:00+00'
  GROUP BY c.contract_id
)
SELECT CAST(floor(lat / 0.01) AS BIGINT) AS cell_lat, CAST(floor(lon / 0.01) AS BIGINT) AS cell_lon,
       COUNT(*) AS contracts, CAST(COALESCE(SUM(p.c), 0) AS BIGINT) AS consumption
FROM service_contracts s LEFT JOIN per_contract p USING (contract_id)
WHERE lat IS NOT NULL AND lon IS NOT NULL
GROUP BY 1, 2
