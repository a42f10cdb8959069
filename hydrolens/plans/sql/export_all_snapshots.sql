-- One snapshot row per (reading time label, owner) from the raw feed: records that
-- can be keyed, faults and repeats included, owned by the smallest contract id
-- listing the meter, readings in (file, pos) order with fields as delivered.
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
), owner AS (
  SELECT u.meter_id, MIN(contract_id) AS contract_id
  FROM service_contracts, UNNEST(meters) AS u(meter_id) GROUP BY u.meter_id
), rows AS (
  SELECT q.file, q.pos, strftime(q.ts, '%Y-%m-%d_%H-%M') AS snapshot, o.contract_id,
    {'meter_id': q.meter_id,
     'model': CASE WHEN json_extract_string(j, '$.Modelo') IS NULL OR json_extract_string(j, '$.Modelo') = '' THEN 'Unknown' ELSE json_extract_string(j, '$.Modelo') END,
     'status': CASE WHEN json_extract_string(j, '$.Estado') IS NULL OR json_extract_string(j, '$.Estado') = '' THEN 'Unknown' ELSE json_extract_string(j, '$.Estado') END,
     'ts': strftime(q.ts, '%Y-%m-%d %H:%M'),
     'register': coalesce(CASE WHEN json_type(j, '$.Lectura') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(trunc(CAST(json_extract(j, '$.Lectura') AS DOUBLE)) AS INTEGER) END, 0),
     'consumption': coalesce(CASE WHEN json_type(j, '$.ConsumoPeriodo') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(trunc(CAST(json_extract(j, '$.ConsumoPeriodo') AS DOUBLE)) AS INTEGER) END, 0),
     'charge': coalesce(json_extract_string(j, '$.TarifaUSD'), '$0.00')} AS r
  FROM q JOIN owner o ON o.meter_id = q.meter_id
  WHERE NOT q.quarantined
)
SELECT snapshot, contract_id, list(r ORDER BY file, pos) AS readings
FROM rows GROUP BY snapshot, contract_id
