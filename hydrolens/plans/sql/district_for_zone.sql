-- Contract zone key to the district of the first area sheet row listing it.
WITH rows AS (
  SELECT row_no, upper(trim(zone)) AS zone_key, 'D' || CAST(TRY_CAST(trim(district) AS INTEGER) AS VARCHAR) AS district
  FROM area_sheet WHERE zone IS NOT NULL AND district IS NOT NULL AND TRY_CAST(trim(district) AS INTEGER) IS NOT NULL
), first AS (SELECT zone_key, arg_min(district, row_no) AS district FROM rows GROUP BY zone_key)
SELECT c.contract_id, f.zone_key, f.district
FROM service_contracts c JOIN first f ON f.zone_key = upper(trim(c.zone))
