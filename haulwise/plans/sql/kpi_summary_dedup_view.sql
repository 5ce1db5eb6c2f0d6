-- One-row summary of live shipments joined to every cost row and their route,
-- each shipment and cost row counted once; the delay rate is the share of
-- shipments with any delay. Exact integer rounding.
WITH s AS (SELECT DISTINCT ON (shipment_id) * FROM shipments),
d AS (SELECT DISTINCT shipment_id FROM delays),
co AS (
  SELECT *, CAST(fuel_cost + toll_cost + labour_cost + other_cost AS DECIMAL(10,2)) AS total_cost
  FROM costs
),
a AS (
  SELECT count(DISTINCT s.shipment_id) AS total_shipments,
         sum(co.total_cost) AS total_cost_eur,
         CAST(sum(co.total_cost) * 100 AS HUGEINT) AS cost_cents,
         CAST(count(co.total_cost) AS HUGEINT) AS cost_n,
         CAST(sum(r.distance_km) * 100 AS HUGEINT) AS dist_cents,
         CAST(count(*) FILTER (WHERE s.status = 'delivered' AND s.actual_delivery <= s.expected_delivery) AS HUGEINT) AS on_time,
         CAST(count(*) FILTER (WHERE s.status = 'delivered') AS HUGEINT) AS delivered,
         CAST(count(DISTINCT d.shipment_id) AS HUGEINT) AS delayed,
         min(s.shipment_date) AS data_from,
         max(s.shipment_date) AS data_to
  FROM s
  JOIN co ON s.shipment_id = co.shipment_id
  JOIN routes r ON s.route_id = r.route_id
  LEFT JOIN d ON s.shipment_id = d.shipment_id
  WHERE s.status NOT IN ('cancelled', 'lost')
)
SELECT total_shipments, total_cost_eur,
       CAST(CASE WHEN cost_n > 0 THEN sign(cost_cents) * ((2 * abs(cost_cents) + cost_n) // (2 * cost_n)) END
            * 0.01 AS DECIMAL(14,2)) AS avg_cost_per_shipment,
       CAST(CASE WHEN dist_cents <> 0 THEN sign(cost_cents) * sign(dist_cents)
                 * ((2 * abs(cost_cents) * 10000 + abs(dist_cents)) // (2 * abs(dist_cents))) END
            * 0.0001 AS DECIMAL(20,4)) AS overall_cost_per_km,
       CAST(CASE WHEN delivered > 0 THEN (20000 * on_time + delivered) // (2 * delivered) END
            * 0.01 AS DECIMAL(7,2)) AS on_time_rate_pct,
       CAST(CASE WHEN total_shipments > 0 THEN (20000 * delayed + total_shipments) // (2 * total_shipments) END
            * 0.01 AS DECIMAL(7,2)) AS delay_rate_pct,
       data_from, data_to
FROM a
