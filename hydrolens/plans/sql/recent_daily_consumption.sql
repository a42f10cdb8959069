-- Daily totals of the latest 15 days that have readings, oldest first.
SELECT * FROM (
  SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, CAST(SUM(COALESCE(consumption, 0)) AS BIGINT) AS total
  FROM meter_readings GROUP BY 1 ORDER BY day DESC LIMIT 15
) ORDER BY day
