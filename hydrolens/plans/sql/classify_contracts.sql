-- Category code stripped and upper-cased; residential when the description mentions it.
SELECT contract_id,
       upper(regexp_replace(category, '^[\t\n\x0B\f\r\x1C-\x1F \x85\xA0]+|[\t\n\x0B\f\r\x1C-\x1F \x85\xA0]+$', '', 'g')) AS category_code,
       COALESCE(contains(lower(category_desc), 'residencial'), false) AS residential
FROM service_contracts
