-- The sixteen audit checks over the cleansed tables: tidy carriers, routes as
-- stored, repaired shipments, de-duplicated non-zero costs, distinct delays.
WITH c_carriers AS (SELECT * FROM (
SELECT carrier_id, trim(carrier_name, ' ') AS carrier_name, country_code, carrier_type,
       lower(trim(contact_email, ' ')) AS contact_email, is_active, created_at
FROM carriers
)),
c_routes AS (SELECT * FROM routes),
c_shipments AS (SELECT * FROM (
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
)),
c_costs AS (SELECT * FROM (
SELECT *, CAST(fuel_cost + toll_cost + labour_cost + other_cost AS DECIMAL(10,2)) AS total_cost
FROM costs
WHERE cost_id IN (SELECT min(cost_id) FROM costs GROUP BY shipment_id)
  AND NOT COALESCE(fuel_cost = 0 AND toll_cost = 0 AND labour_cost = 0 AND other_cost = 0, false)
)),
c_delays AS (SELECT DISTINCT ON (delay_id) * FROM delays)
SELECT * FROM (
SELECT 'shipments.weight_kg IS NULL' AS check_name, count(*) FILTER (WHERE weight_kg IS NULL) AS issue_count FROM c_shipments
UNION ALL SELECT 'delivered but no actual_delivery', count(*) FILTER (WHERE status = 'delivered' AND actual_delivery IS NULL) FROM c_shipments
UNION ALL SELECT 'shipments without cost record', count(*) FROM c_shipments s
  LEFT JOIN (SELECT DISTINCT shipment_id FROM c_costs) c ON s.shipment_id = c.shipment_id
  WHERE c.shipment_id IS NULL AND s.status <> 'cancelled'
UNION ALL SELECT 'routes with distance <= 0', count(*) FILTER (WHERE distance_km IS NULL OR distance_km <= 0) FROM c_routes
UNION ALL SELECT 'negative weight_kg', count(*) FILTER (WHERE weight_kg < 0) FROM c_shipments
UNION ALL SELECT 'weight_kg > 40000 kg', count(*) FILTER (WHERE weight_kg > 40000) FROM c_shipments
UNION ALL SELECT 'negative cost components', count(*) FILTER (WHERE fuel_cost < 0 OR toll_cost < 0 OR labour_cost < 0 OR other_cost < 0) FROM c_costs
UNION ALL SELECT 'actual_delivery before shipment_date', count(*) FILTER (WHERE actual_delivery < shipment_date) FROM c_shipments
UNION ALL SELECT 'expected_delivery before shipment_date', count(*) FILTER (WHERE expected_delivery < shipment_date) FROM c_shipments
UNION ALL SELECT 'duplicate cost rows (same shipment_id)', count(*) FROM (SELECT shipment_id FROM c_costs GROUP BY shipment_id HAVING count(*) > 1)
UNION ALL SELECT 'near-duplicate shipments', count(*) FROM (SELECT 1 FROM c_shipments GROUP BY carrier_id, route_id, shipment_date, weight_kg HAVING count(*) > 1)
UNION ALL SELECT 'orphan carrier_id in shipments', count(*) FROM c_shipments s WHERE NOT EXISTS (SELECT 1 FROM c_carriers c WHERE c.carrier_id = s.carrier_id)
UNION ALL SELECT 'orphan route_id in shipments', count(*) FROM c_shipments s WHERE NOT EXISTS (SELECT 1 FROM c_routes r WHERE r.route_id = s.route_id)
UNION ALL SELECT 'orphan shipment_id in delays', count(*) FROM c_delays d WHERE NOT EXISTS (SELECT 1 FROM c_shipments s WHERE s.shipment_id = d.shipment_id)
UNION ALL SELECT 'shipments with inactive carrier', count(*) FROM c_shipments s JOIN c_carriers c ON s.carrier_id = c.carrier_id WHERE c.is_active = false
UNION ALL SELECT 'delays for non-late deliveries', count(*) FROM c_delays d JOIN c_shipments s ON d.shipment_id = s.shipment_id
  WHERE s.actual_delivery IS NULL OR s.actual_delivery <= s.expected_delivery
)
