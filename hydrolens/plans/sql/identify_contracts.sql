-- Per search, the contracts of the first matching tier (id, name, meter list)
-- that have a reading at 2025-05-20 08:00 UTC; '' matches nothing; a search
-- with none kept gives one row of NULLs.
WITH t AS (SELECT search_id, regexp_replace(term, '^[\t\n\x0B\f\r\x1C-\x1F \x85\xA0]+|[\t\n\x0B\f\r\x1C-\x1F \x85\xA0]+$', '', 'g') AS t FROM search_terms),
tiers AS (
  SELECT t.search_id, c.contract_id, 1 AS tier FROM t JOIN service_contracts c ON c.contract_id = t.t WHERE t.t <> ''
  UNION ALL
  SELECT t.search_id, c.contract_id, 2 FROM t JOIN service_contracts c ON c.name = t.t WHERE t.t <> ''
  UNION ALL
  SELECT t.search_id, c.contract_id, 3 FROM t JOIN service_contracts c ON list_contains(c.meters, t.t) WHERE t.t <> ''
), best AS (SELECT search_id, MIN(tier) AS tier FROM tiers GROUP BY search_id),
m AS (SELECT DISTINCT x.search_id, x.contract_id FROM tiers x JOIN best USING (search_id, tier)),
b AS (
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
),
kept AS (SELECT m.search_id, m.contract_id, n.readings FROM m JOIN nested n ON n.contract_id = m.contract_id)
SELECT search_id, contract_id, readings FROM kept
UNION ALL
SELECT search_id, NULL, NULL FROM t WHERE search_id NOT IN (SELECT search_id FROM kept)
