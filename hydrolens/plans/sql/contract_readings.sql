-- (contract, list position, reading at 2025-05-20 08:00 UTC of that meter).
WITH b AS (
  SELECT contract_id, zone, CAST(u.pos - 1 AS INTEGER) AS meter_pos, meters[u.pos] AS meter_id
  FROM service_contracts, UNNEST(generate_series(1, len(meters))) AS u(pos)
  WHERE meters IS NOT NULL AND len(meters) > 0
)
SELECT b.contract_id, b.meter_pos, b.meter_id, b.zone, r.consumption, r.status
FROM b JOIN meter_readings r ON r.meter_id = b.meter_id
WHERE r.ts = TIMESTAMPTZ '2025-05-20 08:00:00+00'
