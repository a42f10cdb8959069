-- The meter bridge: one row per meter list element with its 0-based position.
SELECT contract_id, CAST(u.pos - 1 AS INTEGER) AS meter_pos, meters[u.pos] AS meter_id
FROM service_contracts, UNNEST(generate_series(1, len(meters))) AS u(pos)
WHERE meters IS NOT NULL AND len(meters) > 0
