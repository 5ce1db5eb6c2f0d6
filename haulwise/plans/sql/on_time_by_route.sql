-- On-time rate and mean days late per route over the on-time view's rows.
WITH s AS (SELECT DISTINCT ON (shipment_id) * FROM shipments),
b AS (
  SELECT s.route_id, r.origin_city, r.dest_city,
         CASE WHEN s.actual_delivery IS NOT NULL AND s.actual_delivery <= s.expected_delivery THEN 1 ELSE 0 END AS on_time,
         CASE WHEN s.actual_delivery > s.expected_delivery THEN s.actual_delivery - s.expected_delivery ELSE 0 END AS days_late
  FROM s JOIN carriers c ON s.carrier_id = c.carrier_id JOIN routes r ON s.route_id = r.route_id
  WHERE s.status = 'delivered'
)
SELECT route_id, origin_city, dest_city, count(*) AS deliveries,
       CAST(((20000 * CAST(sum(on_time) AS HUGEINT) + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(7,2)) AS route_on_time_rate_pct,
       CAST(((200 * CAST(sum(days_late) AS HUGEINT) + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(12,2)) AS avg_days_late
FROM b GROUP BY 1, 2, 3
