-- Readings, consumption and faulty meters per zone and day over the loaded tables.
WITH contracts AS ({load_contracts}
), readings AS ({load_readings}
), errors AS ({load_errors}
), listed AS (SELECT contract_id, zone, unnest(meters) AS meter_id FROM contracts),
r AS (
  SELECT zone, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS readings, SUM(COALESCE(consumption, 0)) AS consumption
  FROM listed JOIN readings USING (meter_id) GROUP BY 1, 2
), e AS (
  SELECT zone, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(DISTINCT (contract_id, meter_id)) AS faulty_meters
  FROM listed JOIN errors USING (meter_id) GROUP BY 1, 2
)
SELECT zone, day, COALESCE(readings, 0), CAST(COALESCE(consumption, 0) AS BIGINT), COALESCE(faulty_meters, 0)
FROM r FULL JOIN e USING (zone, day)
