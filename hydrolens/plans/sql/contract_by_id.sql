-- The contract CT-00000001, null meter list as empty.
SELECT * REPLACE (COALESCE(meters, []::VARCHAR[]) AS meters) FROM service_contracts WHERE contract_id = 'CT-00000001'
