-- On-time rate per carrier and dispatch month over the on-time view's rows.
WITH s AS (SELECT DISTINCT ON (shipment_id) * FROM shipments),
b AS (
  SELECT s.carrier_id, CAST(date_trunc('month', s.shipment_date) AS DATE) AS shipment_month,
         CASE WHEN s.actual_delivery IS NOT NULL AND s.actual_delivery <= s.expected_delivery THEN 1 ELSE 0 END AS on_time,
         CASE WHEN s.actual_delivery > s.expected_delivery THEN s.actual_delivery - s.expected_delivery ELSE 0 END AS days_late
  FROM s JOIN carriers c ON s.carrier_id = c.carrier_id JOIN routes r ON s.route_id = r.route_id
  WHERE s.status = 'delivered'
)
SELECT carrier_id, shipment_month, count(*) AS deliveries, sum(on_time) AS on_time,
       CAST(((20000 * CAST(sum(on_time) AS HUGEINT) + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(7,2)) AS on_time_rate_pct,
       sum(days_late) AS total_days_late
FROM b GROUP BY 1, 2
