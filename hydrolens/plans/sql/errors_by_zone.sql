-- Faulty listed (contract, meter) pairs per zone at 2025-05-20 08:00 UTC.
SELECT zone, COUNT(*) AS faulty_meters FROM (
  SELECT DISTINCT c.contract_id, u.meter_id, c.zone
  FROM service_contracts c, UNNEST(c.meters) AS u(meter_id)
  WHERE u.meter_id IN (SELECT meter_id FROM iot_errors WHERE ts = TIMESTAMPTZ '2025-05-20 08:00:00+00')
) GROUP BY zone
