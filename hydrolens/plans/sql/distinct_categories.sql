-- Sorted distinct stripped, title-cased descriptions; blank is ''.
SELECT DISTINCT CASE WHEN d IS NULL OR d = '' THEN ''
       ELSE array_to_string(list_transform(regexp_extract_all(lower(d), '(\p{L}+|[^\p{L}]+)', 1),
                                           lambda x: upper(x[1]) || x[2:]), '') END AS label
FROM (SELECT regexp_replace(category_desc, '^[\t\n\x0B\f\r\x1C-\x1F \x85\xA0]+|[\t\n\x0B\f\r\x1C-\x1F \x85\xA0]+$', '', 'g') AS d
      FROM service_contracts)
ORDER BY label
