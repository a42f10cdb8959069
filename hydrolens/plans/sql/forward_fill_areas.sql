-- Area sheet with boroughs filled down, district as a number and zone as a key.
SELECT row_no, borough, TRY_CAST(trim(district) AS INTEGER) AS district_no, upper(trim(zone)) AS zone FROM (
  SELECT row_no, district, zone, last_value(borough IGNORE NULLS) OVER (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS borough
  FROM area_sheet
) WHERE zone IS NOT NULL AND district IS NOT NULL
