-- Contracts inside the inclusive box lat -17.45..-17.35, lon -66.25..-66.15.
SELECT contract_id, name, lat, lon, zone, COALESCE(meters, []::VARCHAR[]) AS meters FROM service_contracts
WHERE lat BETWEEN -17.45 AND -17.35 AND lon BETWEEN -66.25 AND -66.15
