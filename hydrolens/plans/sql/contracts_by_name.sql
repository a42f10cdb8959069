-- Contracts of the holder named on the smallest contract id with a non-empty name.
SELECT * REPLACE (COALESCE(meters, []::VARCHAR[]) AS meters) FROM service_contracts
WHERE name = (SELECT name FROM service_contracts WHERE name <> '' ORDER BY contract_id LIMIT 1)
