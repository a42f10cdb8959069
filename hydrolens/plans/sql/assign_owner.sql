-- Keyed records with the smallest contract id listing their meter.
WITH f AS (
  SELECT batch_id, arrived_at, file, pos, body, try_cast(body AS JSON) AS j FROM reading_feed
), bad AS (SELECT DISTINCT file FROM f WHERE j IS NULL),
k AS (
  SELECT f.*, f.file IN (SELECT file FROM bad) AS unreadable,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.CodigoMedidor') = 'VARCHAR'
              AND length(json_extract_string(j, '$.CodigoMedidor')) > 0
         THEN json_extract_string(j, '$.CodigoMedidor') END AS meter_id,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.FechaHora') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(j, '$.FechaHora'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}')
         THEN try_strptime(json_extract_string(j, '$.FechaHora'), '%Y-%m-%d %H:%M') AT TIME ZONE 'UTC' END AS ts
  FROM f
), q AS (
  SELECT *, unreadable OR meter_id IS NULL OR ts IS NULL AS quarantined FROM k
), d AS (
  SELECT q.*, CASE WHEN NOT quarantined THEN pos > MIN(pos) OVER (PARTITION BY file, meter_id, ts) END AS dup FROM q
), typed AS (
  SELECT d.*,
    json_type(j, '$.Estado') AS est_t,
    regexp_replace(json_extract_string(j, '$.Estado'), '^[\t\n\x0B\f\r\x1C-\x1F \x85\xA0]+|[\t\n\x0B\f\r\x1C-\x1F \x85\xA0]+$', '', 'g') AS est,
    CASE WHEN json_type(j, '$.Antena') IS NULL THEN 0 WHEN json_type(j, '$.Antena') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
         THEN TRY_CAST(trunc(CAST(json_extract(j, '$.Antena') AS DOUBLE)) AS INTEGER) END AS antenna,
    CASE WHEN json_type(j, '$.Lectura') IS NULL THEN 0 WHEN json_type(j, '$.Lectura') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
         THEN TRY_CAST(trunc(CAST(json_extract(j, '$.Lectura') AS DOUBLE)) AS INTEGER) END AS register,
    CASE WHEN json_type(j, '$.ConsumoPeriodo') IS NULL THEN 0 WHEN json_type(j, '$.ConsumoPeriodo') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
         THEN TRY_CAST(trunc(CAST(json_extract(j, '$.ConsumoPeriodo') AS DOUBLE)) AS INTEGER) END AS consumption,
    CASE WHEN json_type(j, '$.TarifaUSD') IS NULL THEN CAST(0 AS DECIMAL(12,2))
         WHEN json_type(j, '$.TarifaUSD') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(j, '$.TarifaUSD') AS DECIMAL(12,2))
         WHEN json_type(j, '$.TarifaUSD') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.TarifaUSD'), '\$[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(substr(json_extract_string(j, '$.TarifaUSD'), 2) AS DECIMAL(12,2)) END AS charge_usd,
    CASE WHEN json_type(j, '$.FechaInstalacion') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.FechaInstalacion'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN CAST(try_strptime(json_extract_string(j, '$.FechaInstalacion'), '%Y-%m-%d') AS DATE) END AS installed_on,
    CASE WHEN json_type(j, '$.Modelo') IS NULL THEN '' WHEN json_type(j, '$.Modelo') = 'NULL' THEN NULL
         ELSE json_extract_string(j, '$.Modelo') END AS model
  FROM d
), o AS (
  SELECT typed.*,
    CASE WHEN quarantined THEN 'quarantine'
         WHEN dup THEN 'DUPLICADO'
         WHEN est_t IS NOT NULL AND est_t <> 'VARCHAR' THEN 'PARSE_ERROR'
         WHEN est_t IS NULL OR est = '' THEN 'Sin estado'
         WHEN est NOT IN ('Automatico (Bien)', 'Manual') THEN est
         WHEN antenna IS NULL OR register IS NULL OR consumption IS NULL OR charge_usd IS NULL OR installed_on IS NULL THEN 'PARSE_ERROR'
         ELSE 'valid' END AS outcome
  FROM typed
)
, owners AS (SELECT u.meter_id, MIN(c.contract_id) AS owner FROM service_contracts c, UNNEST(c.meters) AS u(meter_id) GROUP BY u.meter_id)
SELECT o.file, o.pos, o.meter_id, w.owner FROM o JOIN owners w ON w.meter_id = o.meter_id WHERE NOT o.quarantined
