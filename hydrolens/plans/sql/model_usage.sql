-- Readings per model at 2025-05-20 08:00 UTC; blank model is DESCONOCIDO.
SELECT CASE WHEN model IS NULL OR model = '' THEN 'DESCONOCIDO' ELSE model END AS label, COUNT(*) AS readings
FROM meter_readings WHERE ts = TIMESTAMPTZ '2025-05-20 08:00:00+00' GROUP BY 1
