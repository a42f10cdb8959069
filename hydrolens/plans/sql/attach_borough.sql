-- Borough of the first area sheet row matching district number and zone key.
WITH sheet AS (
  SELECT row_no, TRY_CAST(trim(district) AS INTEGER) AS district_no, upper(trim(zone)) AS zone_key,
         last_value(borough IGNORE NULLS) OVER (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS borough, zone, district
  FROM area_sheet
), first AS (
  SELECT district_no, zone_key, arg_min(borough, row_no) AS borough FROM sheet
  WHERE zone IS NOT NULL AND district IS NOT NULL AND district_no IS NOT NULL GROUP BY 1, 2
)
SELECT c.contract_id, f.district_no, f.zone_key, f.borough
FROM service_contracts c
JOIN first f ON f.district_no = TRY_CAST(regexp_replace(trim(c.district), '^D+', '') AS INTEGER) AND f.zone_key = upper(trim(c.zone))
