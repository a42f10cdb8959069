-- Contracts inside outline D5 (name compared trimmed and upper-cased): an odd
-- number of half-open ray crossings, or within 1e-9 degrees of an edge.
WITH b AS (
  SELECT CASE WHEN len(ring) > 1 AND ring[len(ring)] = ring[1] THEN ring[1:len(ring) - 1] ELSE ring END AS pts
  FROM district_boundaries WHERE upper(trim(name)) = 'D5'
), e AS (
  SELECT pts[i].lon AS x1, pts[i].lat AS y1,
         pts[CASE WHEN i = len(pts) THEN 1 ELSE i + 1 END].lon AS x2,
         pts[CASE WHEN i = len(pts) THEN 1 ELSE i + 1 END].lat AS y2, len(pts) AS n
  FROM b, UNNEST(range(1, len(pts) + 1)) AS t(i)
), c AS (SELECT contract_id, lat, lon FROM service_contracts WHERE lat IS NOT NULL AND lon IS NOT NULL),
crossing AS (
  SELECT c.contract_id FROM c, e
  WHERE e.n >= 3 AND ((e.y1 > c.lat) <> (e.y2 > c.lat))
    AND c.lon < e.x1 + (c.lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
  GROUP BY c.contract_id HAVING COUNT(*) % 2 = 1
), proj AS (
  SELECT c.contract_id, c.lat, c.lon, e.*,
         CASE WHEN (e.x2 - e.x1) * (e.x2 - e.x1) + (e.y2 - e.y1) * (e.y2 - e.y1) = 0 THEN 0
              ELSE greatest(0, least(1, ((c.lon - e.x1) * (e.x2 - e.x1) + (c.lat - e.y1) * (e.y2 - e.y1))
                                        / ((e.x2 - e.x1) * (e.x2 - e.x1) + (e.y2 - e.y1) * (e.y2 - e.y1)))) END AS t
  FROM c, e
), edge AS (
  SELECT DISTINCT contract_id FROM proj
  WHERE sqrt(power(lon - (x1 + t * (x2 - x1)), 2) + power(lat - (y1 + t * (y2 - y1)), 2)) <= 1e-9
), chosen AS (SELECT contract_id FROM crossing UNION SELECT contract_id FROM edge)
SELECT contract_id, lat, lon FROM c
WHERE contract_id IN (SELECT contract_id FROM chosen) OR NOT EXISTS (SELECT 1 FROM b)
