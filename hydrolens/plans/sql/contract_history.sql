-- Every version of each contract: the stored row, then each arrival's last record, if it changes anything.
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
), cleaned AS (
  SELECT
    json_extract_string(j, '$.ContratoID') AS contract_id,
    coalesce(json_extract_string(j, '$.Categoria'), '') AS category,
    coalesce(json_extract_string(j, '$.DescripcionCategoria'), '') AS category_desc,
    coalesce(json_extract_string(j, '$.Nombre'), '') AS name,
    coalesce(json_extract_string(j, '$."Razon Social"'), '') AS company,
    coalesce(json_extract_string(j, '$.Email'), '') AS email,
    coalesce(json_extract_string(j, '$.Telefono'), '') AS phone,
    coalesce(TRY_CAST(json_extract_string(j, '$."CI/NIT"') AS BIGINT), 0) AS tax_id,
    coalesce(json_extract_string(j, '$."Tipo Infraestructura"'), '') AS premises_type,
    coalesce(regexp_replace(regexp_replace(borough_raw, '\r\n|\n|\r', ' ', 'g'),
                            '^[\t\n\x0B\f\r\x1C-\x1F \x85\xA0]+|[\t\n\x0B\f\r\x1C-\x1F \x85\xA0]+$', '', 'g'), '') AS borough,
    CASE WHEN dist IS NULL THEN '' WHEN dist = '' OR starts_with(dist, 'D') THEN dist ELSE 'D' || dist END AS district,
    coalesce(json_extract_string(j, '$.Zona'), '') AS zone,
    CASE WHEN json_type(j, '$.Latitud') IS NULL THEN 0.0 ELSE TRY_CAST(json_extract_string(j, '$.Latitud') AS DOUBLE) END AS lat,
    CASE WHEN json_type(j, '$.Longitud') IS NULL THEN 0.0 ELSE TRY_CAST(json_extract_string(j, '$.Longitud') AS DOUBLE) END AS lon,
    CASE WHEN json_type(j, '$.Medidores') = 'ARRAY' THEN coalesce(CAST(json_extract(j, '$.Medidores') AS VARCHAR[]), [])
         WHEN json_type(j, '$.Medidores') = 'VARCHAR' THEN [json_extract_string(j, '$.Medidores')]
         ELSE CAST([] AS VARCHAR[]) END AS meters,
    1 AS p, arrived_at, batch_id, file, pos
  FROM d
), delivered AS (
  SELECT * FROM cleaned
  QUALIFY row_number() OVER (PARTITION BY contract_id, arrived_at ORDER BY batch_id DESC, file DESC, pos DESC) = 1
), records AS (
  SELECT contract_id, arrived_at, ROW(category, category_desc, name, company, email, phone, tax_id, premises_type,
         borough, district, zone, lat, lon, meters) AS r FROM delivered
  UNION ALL
  SELECT contract_id, NULL, ROW(category, category_desc, name, company, email, phone, tax_id, premises_type,
         borough, district, zone, lat, lon, meters) FROM service_contracts
), marked AS (
  SELECT *, row_number() OVER w AS n, lag(r) OVER w AS before FROM records
  WINDOW w AS (PARTITION BY contract_id ORDER BY arrived_at NULLS FIRST)
), versions AS (
  SELECT contract_id, arrived_at, r, row_number() OVER w AS version, lead(arrived_at) OVER w AS valid_to
  FROM marked WHERE n = 1 OR r IS DISTINCT FROM before
  WINDOW w AS (PARTITION BY contract_id ORDER BY arrived_at NULLS FIRST)
)
SELECT contract_id, version, arrived_at AS valid_from, valid_to,
       r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[8], r[9], r[10], r[11], r[12], r[13], r[14]
FROM versions
