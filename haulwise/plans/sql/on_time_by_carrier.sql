-- On-time rate per carrier over delivered shipments with known carrier and route.
WITH s AS (SELECT DISTINCT ON (shipment_id) * FROM shipments),
b AS (
  SELECT s.carrier_id, c.carrier_name,
         CASE WHEN s.actual_delivery IS NOT NULL AND s.actual_delivery <= s.expected_delivery THEN 1 ELSE 0 END AS on_time
  FROM s JOIN carriers c ON s.carrier_id = c.carrier_id JOIN routes r ON s.route_id = r.route_id
  WHERE s.status = 'delivered'
)
SELECT carrier_id, carrier_name,
       CAST(((20000 * CAST(sum(on_time) AS HUGEINT) + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(7,2)) AS carrier_on_time_rate_pct
FROM b GROUP BY carrier_id, carrier_name
