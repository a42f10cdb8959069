-- Feed records a load cannot key, with origin, raw text and reason: every row of a
-- file holding malformed JSON, non-objects, and objects without a usable meter or time.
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
SELECT file, pos, body AS raw,
  CASE WHEN unreadable THEN 'unreadable file'
       WHEN json_type(j) <> 'OBJECT' THEN 'not an object'
       WHEN meter_id IS NULL THEN 'no meter id'
       ELSE 'bad or missing time' END AS reason
FROM q WHERE quarantined
