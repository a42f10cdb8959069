-- Latest time, consumption and register, and consumption per UTC hour of day, per meter.
SELECT meter_id, MAX(ts) AS last_ts, arg_max_null(consumption, ts) AS last_consumption, arg_max_null(register, ts) AS last_register,
       [CAST(SUM(CASE WHEN hour(ts AT TIME ZONE 'UTC') = 0 THEN COALESCE(consumption, 0) ELSE 0 END) AS BIGINT),
       CAST(SUM(CASE WHEN hour(ts AT TIME ZONE 'UTC') = 1 THEN COALESCE(consumption, 0) ELSE 0 END) AS BIGINT),
       CAST(SUM(CASE WHEN hour(ts AT TIME ZONE 'UTC') = 2 THEN COALESCE(consumption, 0) ELSE 0 END) AS BIGINT),
       CAST(SUM(CASE WHEN hour(ts AT TIME ZONE 'UTC') = 3 THEN COALESCE(consumption, 0) ELSE 0 END) AS BIGINT),
       CAST(SUM(CASE WHEN hour(ts AT TIME ZONE 'UTC') = 4 THEN COALESCE(consumption, 0) ELSE 0 END) AS BIGINT),
       CAST(SUM(CASE WHEN hour(ts AT TIME ZONE 'UTC') = 5 THEN COALESCE(consumption, 0) ELSE 0 END) AS BIGINT),
       CAST(SUM(CASE WHEN hour(ts AT TIME ZONE 'UTC') = 6 THEN COALESCE(consumption, 0) ELSE 0 END) AS BIGINT),
       CAST(SUM(CASE WHEN hour(ts AT TIME ZONE 'UTC') = 7 THEN COALESCE(consumption, 0) ELSE 0 END) AS BIGINT),
       CAST(SUM(CASE WHEN hour(ts AT TIME ZONE 'UTC') = 8 THEN COALESCE(consumption, 0) ELSE 0 END) AS BIGINT),
       CAST(SUM(CASE WHEN hour(ts AT TIME ZONE 'UTC') = 9 THEN COALESCE(consumption, 0) ELSE 0 END) AS BIGINT),
       CAST(SUM(CASE WHEN hour(ts AT TIME ZONE 'UTC') = 10 THEN COALESCE(consumption, 0) ELSE 0 END) AS BIGINT),
       CAST(SUM(CASE WHEN hour(ts AT TIME ZONE 'UTC') = 11 THEN COALESCE(consumption, 0) ELSE 0 END) AS BIGINT),
       CAST(SUM(CASE WHEN hour(ts AT TIME ZONE 'UTC') = 12 THEN COALESCE(consumption, 0) ELSE 0 END) AS BIGINT),
       CAST(SUM(CASE WHEN hour(ts AT TIME ZONE 'UTC') = 13 THEN COALESCE(consumption, 0) ELSE 0 END) AS BIGINT),
       CAST(SUM(CASE WHEN hour(ts AT TIME ZONE 'UTC') = 14 THEN COALESCE(consumption, 0) ELSE 0 END) AS BIGINT),
       CAST(SUM(CASE WHEN hour(ts AT TIME ZONE 'UTC') = 15 THEN COALESCE(consumption, 0) ELSE 0 END) AS BIGINT),
       CAST(SUM(CASE WHEN hour(ts AT TIME ZONE 'UTC') = 16 THEN COALESCE(consumption, 0) ELSE 0 END) AS BIGINT),
       CAST(SUM(CASE WHEN hour(ts AT TIME ZONE 'UTC') = 17 THEN COALESCE(consumption, 0) ELSE 0 END) AS BIGINT),
       CAST(SUM(CASE WHEN hour(ts AT TIME ZONE 'UTC') = 18 THEN COALESCE(consumption, 0) ELSE 0 END) AS BIGINT),
       CAST(SUM(CASE WHEN hour(ts AT TIME ZONE 'UTC') = 19 THEN COALESCE(consumption, 0) ELSE 0 END) AS BIGINT),
       CAST(SUM(CASE WHEN hour(ts AT TIME ZONE 'UTC') = 20 THEN COALESCE(consumption, 0) ELSE 0 END) AS BIGINT),
       CAST(SUM(CASE WHEN hour(ts AT TIME ZONE 'UTC') = 21 THEN COALESCE(consumption, 0) ELSE 0 END) AS BIGINT),
       CAST(SUM(CASE WHEN hour(ts AT TIME ZONE 'UTC') = 22 THEN COALESCE(consumption, 0) ELSE 0 END) AS BIGINT),
       CAST(SUM(CASE WHEN hour(ts AT TIME ZONE 'UTC') = 23 THEN COALESCE(consumption, 0) ELSE 0 END) AS BIGINT)] AS by_hour
FROM meter_readings GROUP BY meter_id
