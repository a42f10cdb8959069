-- Consumption per stripped, title-cased (per letter run) description at 2025-05-20 08:00 UTC; blank is 'Otros'.
WITH labelled AS (
  SELECT contract_id, meters,
         regexp_replace(category_desc, '^[\t\n\x0B\f\r\x1C-\x1F \x85\xA0]+|[\t\n\x0B\f\r\x1C-\x1F \x85\xA0]+$', '', 'g') AS d
  FROM service_contracts
), titled AS (
  SELECT contract_id, meters,
         CASE WHEN d IS NULL OR d = '' THEN 'Otros'
              ELSE array_to_string(list_transform(regexp_extract_all(lower(d), '(\p{L}+|[^\p{L}]+)', 1),
                                                  lambda x: upper(x[1]) || x[2:]), '') END AS label
  FROM labelled
)
SELECT t.label, CAST(SUM(COALESCE(r.consumption, 0)) AS BIGINT) AS total
FROM titled t, UNNEST(t.meters) AS u(meter_id)
JOIN meter_readings r ON r.meter_id = u.meter_id
WHERE r.ts = TIMESTAMPTZ '2025-05-20 08:00:00+00'
GROUP BY t.label
