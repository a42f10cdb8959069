-- Stored readings taken at exactly 2025-05-20 08:00 UTC.
SELECT * FROM meter_readings WHERE ts = TIMESTAMPTZ '2025-05-20 08:00:00+00'
