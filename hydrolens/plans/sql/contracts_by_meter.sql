-- Contracts whose meter list contains MD-00000000A1.
SELECT contract_id, zone, meters FROM service_contracts WHERE list_contains(meters, 'MD-00000000A1')
