-- Readings at 2025-05-20 08:00 UTC of the meters searched for.
SELECT * FROM meter_readings
WHERE ts = TIMESTAMPTZ '2025-05-20 08:00:00+00'
  AND meter_id IN (SELECT term FROM search_terms WHERE starts_with(term, 'MD-'))
