-- Every district outline containing each contract location (half-open crossing test); NULL when none.
WITH b AS (
  SELECT upper(trim(name)) AS district,
         CASE WHEN len(ring) > 1 AND ring[len(ring)] = ring[1] THEN ring[1:len(ring) - 1] ELSE ring END AS pts
  FROM district_boundaries
), e AS (
  SELECT district, pts[i] AS p1, pts[CASE WHEN i = len(pts) THEN 1 ELSE i + 1 END] AS p2, len(pts) AS n
  FROM b, UNNEST(range(1, len(pts) + 1)) AS t(i)
), c AS (SELECT contract_id, lat AS y, lon AS x FROM service_contracts WHERE lat IS NOT NULL AND lon IS NOT NULL),
hits AS (
  SELECT c.contract_id, e.district FROM c, e
  WHERE e.n >= 3 AND ((e.p1.lat > c.y) <> (e.p2.lat > c.y))
    AND c.x < e.p1.lon + (c.y - e.p1.lat) * (e.p2.lon - e.p1.lon) / (e.p2.lat - e.p1.lat)
  GROUP BY c.contract_id, e.district HAVING COUNT(*) % 2 = 1
)
SELECT contract_id, district FROM hits
UNION ALL
SELECT contract_id, NULL AS district FROM service_contracts WHERE contract_id NOT IN (SELECT contract_id FROM hits)
