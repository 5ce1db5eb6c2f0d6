-- Every shipment once with the repairs in order: sign fix, median fills, delivery
-- date fill, impossible dates moved, inactive carriers reassigned, oversized flag.
WITH s0 AS (SELECT DISTINCT ON (shipment_id) * FROM shipments),
s1 AS (SELECT * REPLACE (abs(weight_kg) AS weight_kg) FROM s0),
g AS (
  SELECT cargo_type, CAST(CAST(floor(quantile_cont(CAST(weight_kg * 100 AS BIGINT), 0.5) + 0.5) AS BIGINT) * 0.01 AS DECIMAL(10,2)) AS m
  FROM s1 WHERE weight_kg IS NOT NULL AND cargo_type IS NOT NULL GROUP BY cargo_type
),
s2 AS (SELECT s1.* REPLACE (COALESCE(s1.weight_kg, g.m) AS weight_kg) FROM s1 LEFT JOIN g ON s1.cargo_type = g.cargo_type),
o AS (SELECT CAST(CAST(floor(quantile_cont(CAST(weight_kg * 100 AS BIGINT), 0.5) + 0.5) AS BIGINT) * 0.01 AS DECIMAL(10,2)) AS m FROM s2 WHERE weight_kg IS NOT NULL),
s3 AS (SELECT * REPLACE (CAST(COALESCE(weight_kg, (SELECT m FROM o)) AS DECIMAL(10,2)) AS weight_kg) FROM s2),
s4 AS (SELECT * REPLACE (CASE WHEN status = 'delivered' AND actual_delivery IS NULL THEN expected_delivery ELSE actual_delivery END AS actual_delivery) FROM s3),
s5 AS (SELECT * REPLACE (CASE WHEN actual_delivery < shipment_date THEN CAST(shipment_date + 1 AS DATE) ELSE actual_delivery END AS actual_delivery) FROM s4),
rep AS (
  SELECT o.carrier_id AS old_id,
         (SELECT min(n.carrier_id) FROM carriers n WHERE n.is_active = true AND n.carrier_type = o.carrier_type) AS new_id
  FROM carriers o WHERE o.is_active = false
),
s6 AS (SELECT s5.* REPLACE (COALESCE(rep.new_id, s5.carrier_id) AS carrier_id) FROM s5 LEFT JOIN rep ON s5.carrier_id = rep.old_id),
s7 AS (SELECT * REPLACE (CASE WHEN weight_kg > 35000 AND cargo_type IS NOT NULL THEN 'oversized' ELSE cargo_type END AS cargo_type) FROM s6)
SELECT shipment_id, carrier_id, route_id, shipment_date, weight_kg, volume_m3, cargo_type,
       expected_delivery, actual_delivery, status, created_at
FROM s7
