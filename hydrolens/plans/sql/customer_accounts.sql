-- Contracts linked by tax id, or by holder and email, with the sums of their distinct meters.
WITH RECURSIVE c AS (
  SELECT contract_id, tax_id, email, meters, CASE WHEN name = '' THEN company ELSE name END AS holder FROM service_contracts
), link AS (
  SELECT a.contract_id AS a, b.contract_id AS b FROM c a JOIN c b
    ON (a.tax_id = b.tax_id AND a.tax_id <> 0) OR (a.holder = b.holder AND a.email = b.email AND a.holder <> '' AND a.email <> '')
), reach AS (
  SELECT contract_id AS a, contract_id AS b FROM c UNION SELECT r.a, l.b FROM reach r JOIN link l ON l.a = r.b
), owned AS (SELECT a AS contract_id, MIN(b) AS customer FROM reach GROUP BY a),
m AS (SELECT DISTINCT customer, meter_id FROM owned JOIN (SELECT contract_id, unnest(meters) AS meter_id FROM c) USING (contract_id)),
t AS (
  SELECT customer, COUNT(DISTINCT m.meter_id) AS meters, SUM(r.consumption) AS consumption, SUM(r.charge_usd) AS charges
  FROM m LEFT JOIN meter_readings r USING (meter_id) GROUP BY customer
)
SELECT customer, ANY_VALUE(ids), COALESCE(ANY_VALUE(meters), 0), COALESCE(ANY_VALUE(consumption), 0), COALESCE(ANY_VALUE(charges), 0)
FROM (SELECT customer, list_sort(list(DISTINCT contract_id)) AS ids FROM owned GROUP BY customer) LEFT JOIN t USING (customer)
GROUP BY customer
