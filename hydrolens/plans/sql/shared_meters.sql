-- Meters listed more than once among stored contracts.
SELECT u.meter_id, COUNT(*) AS listings, COUNT(DISTINCT c.contract_id) AS contracts, MIN(c.contract_id) AS first_contract
FROM service_contracts c, UNNEST(c.meters) AS u(meter_id)
GROUP BY u.meter_id HAVING COUNT(*) > 1
