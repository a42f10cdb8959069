-- Runs of two or more consecutive readings (time order, per delivery batch and
-- meter) with one register; per (batch, meter, time) the first delivered copy
-- whose Lectura is a number counts.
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
)
, ev AS (
  SELECT batch_id, meter_id, ts, arg_min(reg, (file, pos)) AS register FROM (
    SELECT batch_id, file, pos, meter_id, ts,
           TRY_CAST(trunc(CAST(json_extract(j, '$.Lectura') AS DOUBLE)) AS INTEGER) AS reg
    FROM q
    WHERE NOT quarantined AND json_type(j, '$.Lectura') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
  ) WHERE reg IS NOT NULL
  GROUP BY batch_id, meter_id, ts
), st AS (
  SELECT *, CASE WHEN LAG(register) OVER w IS NULL OR LAG(register) OVER w <> register THEN 1 ELSE 0 END AS s
  FROM ev WINDOW w AS (PARTITION BY batch_id, meter_id ORDER BY ts)
), runs AS (
  SELECT *, SUM(s) OVER (PARTITION BY batch_id, meter_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM st
)
SELECT batch_id, meter_id, MIN(register) AS register, MIN(ts) AS first_ts, MAX(ts) AS last_ts, COUNT(*) AS readings
FROM runs GROUP BY batch_id, meter_id, run HAVING COUNT(*) >= 2
