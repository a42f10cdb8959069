-- Each contract with a reading at 2025-05-20 08:00 UTC and its readings as
-- an array in meter-list order.
WITH b AS (
  SELECT contract_id, u.pos AS meter_pos, meters[u.pos] AS meter_id
  FROM service_contracts, UNNEST(generate_series(1, len(meters))) AS u(pos)
  WHERE meters IS NOT NULL AND len(meters) > 0
), nested AS (
  SELECT b.contract_id,
         list({'meter_id': b.meter_id,
               'model': CASE WHEN r.model IS NULL OR r.model = '' THEN 'Unknown' ELSE r.model END,
               'status': CASE WHEN r.status IS NULL OR r.status = '' THEN 'Unknown' ELSE r.status END,
               'ts': strftime(r.ts, '%Y-%m-%d %H:%M'),
               'register': coalesce(r.register, 0),
               'consumption': coalesce(r.consumption, 0),
               'charge': '$' || CAST(coalesce(r.charge_usd, 0) AS DECIMAL(12,2))::VARCHAR}
              ORDER BY b.meter_pos) AS readings
  FROM b JOIN meter_readings r ON r.meter_id = b.meter_id
  WHERE r.ts = TIMESTAMPTZ '2025-05-20 08:00:00+00'
  GROUP BY b.contract_id
)
SELECT c.contract_id, c.name, c.zone, n.readings
FROM service_contracts c JOIN nested n ON n.contract_id = c.contract_id
