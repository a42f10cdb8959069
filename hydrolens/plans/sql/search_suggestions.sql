-- Every unresolved search against every id, meter and holder, by edit distance of the simplified texts.
WITH c AS (SELECT *, CASE WHEN name = '' THEN company ELSE name END AS holder FROM service_contracts),
n AS (
  SELECT contract_id, contract_id AS s, 0 AS most FROM c UNION ALL SELECT contract_id, unnest(meters), 0 FROM c
  UNION ALL SELECT contract_id, holder, 2 FROM c
), names AS (
  SELECT s, COUNT(DISTINCT contract_id) AS contracts, MAX(most) AS most,
         trim(regexp_replace(strip_accents(lower(s)), '\s+', ' ', 'g')) AS name FROM n GROUP BY s
), t AS (
  SELECT search_id, trim(regexp_replace(strip_accents(lower(term)), '\s+', ' ', 'g')) AS t FROM search_terms
  WHERE trim(term, E' \t\n') NOT IN (SELECT contract_id FROM c UNION SELECT name FROM c UNION SELECT unnest(meters) FROM c)
), d AS (
  SELECT search_id, s, levenshtein(t, name) AS distance, contracts FROM t JOIN names ON levenshtein(t, name) <= most
  WHERE t <> '' AND name <> ''
)
SELECT search_id, s, distance, contracts FROM d QUALIFY distance = MIN(distance) OVER (PARTITION BY search_id)
