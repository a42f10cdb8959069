-- How searches resolve: id, name, meter or none; readings are not consulted.
WITH t AS (
  SELECT search_id, regexp_replace(term, '^[\t\n\x0B\f\r\x1C-\x1F \x85\xA0]+|[\t\n\x0B\f\r\x1C-\x1F \x85\xA0]+$', '', 'g') AS t FROM search_terms
), m AS (
  SELECT t.t, c.contract_id, 1 AS tier FROM (SELECT DISTINCT t FROM t WHERE t <> '') t JOIN service_contracts c ON c.contract_id = t.t
  UNION ALL
  SELECT t.t, c.contract_id, 2 FROM (SELECT DISTINCT t FROM t WHERE t <> '') t JOIN service_contracts c ON c.name = t.t
  UNION ALL
  SELECT DISTINCT t.t, c.contract_id, 3 FROM (SELECT DISTINCT t FROM t WHERE t <> '') t
    JOIN (SELECT contract_id, u.meter_id FROM service_contracts, UNNEST(meters) AS u(meter_id)) c ON c.meter_id = t.t
), best AS (SELECT t, MIN(tier) AS tier FROM m GROUP BY t),
named AS (SELECT tier, CASE tier WHEN 1 THEN 'id' WHEN 2 THEN 'name' WHEN 3 THEN 'meter' END AS name FROM (VALUES (1), (2), (3)) v(tier))
SELECT COALESCE(n.name, 'none') AS tier, COUNT(*) AS searches,
       COALESCE((SELECT COUNT(DISTINCT m.contract_id) FROM m JOIN best b ON b.t = m.t AND b.tier = m.tier WHERE m.tier = n.tier), 0) AS contracts
FROM t LEFT JOIN best b ON b.t = t.t LEFT JOIN named n ON n.tier = b.tier
GROUP BY n.name, n.tier
