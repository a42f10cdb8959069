-- One contract per search at 2025-05-20 08:00 UTC: by id, else the smallest
-- id among exact name matches; '' matches nothing.
WITH t AS (SELECT search_id, regexp_replace(term, '^[\t\n\x0B\f\r\x1C-\x1F \x85\xA0]+|[\t\n\x0B\f\r\x1C-\x1F \x85\xA0]+$', '', 'g') AS t FROM search_terms),
by_id AS (SELECT t.search_id, c.contract_id FROM t JOIN service_contracts c ON c.contract_id = t.t WHERE t.t <> ''),
by_name AS (
  SELECT t.search_id, MIN(c.contract_id) AS contract_id
  FROM t JOIN service_contracts c ON c.name = t.t WHERE t.t <> '' GROUP BY t.search_id
), chosen AS (
  SELECT t.search_id, coalesce(i.contract_id, n.contract_id) AS contract_id
  FROM t LEFT JOIN by_id i ON i.search_id = t.search_id LEFT JOIN by_name n ON n.search_id = t.search_id
), b AS (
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
SELECT ch.search_id, ch.contract_id,
  CASE WHEN ch.contract_id IS NULL THEN 'no contract'
       WHEN c.meters IS NULL OR len(c.meters) = 0 THEN 'no meters'
       WHEN n.readings IS NULL THEN 'no readings'
       ELSE 'found' END AS outcome,
  n.readings
FROM chosen ch
LEFT JOIN service_contracts c ON c.contract_id = ch.contract_id
LEFT JOIN nested n ON n.contract_id = ch.contract_id
