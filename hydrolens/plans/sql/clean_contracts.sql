-- Typed contract rows from the contract deliveries: JSON objects with a
-- non-empty string ContratoID, one row per record.
WITH f AS (
  SELECT batch_id, arrived_at, file, pos, try_cast(body AS JSON) AS j FROM contract_feed
), o AS (
  SELECT * FROM f
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.ContratoID') = 'VARCHAR'
    AND length(json_extract_string(j, '$.ContratoID')) > 0
), d AS (
  SELECT *,
    regexp_replace(json_extract_string(j, '$.Distrito'),
                   '^[\t\n\x0B\f\r\x1C-\x1F \x85\xA0]+|[\t\n\x0B\f\r\x1C-\x1F \x85\xA0]+$', '', 'g') AS dist,
    coalesce(json_extract_string(j, '$.SubAlcaldia'), json_extract_string(j, '$."SubAlcaldía"')) AS borough_raw
  FROM o
)
SELECT file, pos,
  json_extract_string(j, '$.ContratoID') AS contract_id,
  coalesce(json_extract_string(j, '$.Categoria'), '') AS category,
  coalesce(json_extract_string(j, '$.DescripcionCategoria'), '') AS category_desc,
  coalesce(json_extract_string(j, '$.Nombre'), '') AS name,
  coalesce(json_extract_string(j, '$."Razon Social"'), '') AS company,
  coalesce(TRY_CAST(json_extract_string(j, '$."CI/NIT"') AS BIGINT), 0) AS tax_id,
  coalesce(regexp_replace(regexp_replace(borough_raw, '\r\n|\n|\r', ' ', 'g'),
                          '^[\t\n\x0B\f\r\x1C-\x1F \x85\xA0]+|[\t\n\x0B\f\r\x1C-\x1F \x85\xA0]+$', '', 'g'), '') AS borough,
  CASE WHEN dist IS NULL THEN '' WHEN dist = '' OR starts_with(dist, 'D') THEN dist ELSE 'D' || dist END AS district,
  coalesce(json_extract_string(j, '$.Zona'), '') AS zone,
  CASE WHEN json_type(j, '$.Latitud') IS NULL THEN 0.0 ELSE TRY_CAST(json_extract_string(j, '$.Latitud') AS DOUBLE) END AS lat,
  CASE WHEN json_type(j, '$.Longitud') IS NULL THEN 0.0 ELSE TRY_CAST(json_extract_string(j, '$.Longitud') AS DOUBLE) END AS lon,
  CASE WHEN json_type(j, '$.Medidores') = 'ARRAY' THEN coalesce(CAST(json_extract(j, '$.Medidores') AS VARCHAR[]), [])
       WHEN json_type(j, '$.Medidores') = 'VARCHAR' THEN [json_extract_string(j, '$.Medidores')]
       ELSE CAST([] AS VARCHAR[]) END AS meters
FROM d
