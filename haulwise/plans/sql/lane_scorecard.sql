-- Per origin and destination country: routes, shipments, cost, cost per km,
-- deliveries, on-time rate and delay days.
WITH s AS (SELECT DISTINCT ON (shipment_id) * FROM shipments),
co AS (SELECT *, CAST(fuel_cost + toll_cost + labour_cost + other_cost AS DECIMAL(10,2)) AS t FROM costs),
d AS (SELECT DISTINCT ON (delay_id) * FROM delays),
sr AS (SELECT s.*, r.origin_country, r.dest_country, r.distance_km FROM s JOIN routes r ON s.route_id = r.route_id),
lanes AS (SELECT origin_country, dest_country, count(*) AS routes FROM routes GROUP BY 1, 2),
vol AS (
  SELECT origin_country, dest_country, count(*) AS shipments,
         count(*) FILTER (WHERE status = 'delivered') AS deliveries,
         CAST(count(*) FILTER (WHERE status = 'delivered' AND actual_delivery <= expected_delivery) AS HUGEINT) AS on_time
  FROM sr GROUP BY 1, 2
),
cost AS (
  SELECT origin_country, dest_country, sum(co.t) AS total_cost,
         CAST(sum(co.t) * 100 AS HUGEINT) AS n, CAST(sum(sr.distance_km) * 100 AS HUGEINT) AS dd
  FROM sr JOIN co ON sr.shipment_id = co.shipment_id GROUP BY 1, 2
),
dl AS (SELECT origin_country, dest_country, sum(d.delay_days) AS days FROM d JOIN sr ON d.shipment_id = sr.shipment_id GROUP BY 1, 2)
SELECT l.origin_country, l.dest_country, l.routes, COALESCE(vol.shipments, 0) AS shipments, cost.total_cost,
       CAST(CASE WHEN cost.dd <> 0 THEN sign(cost.n) * sign(cost.dd) * ((2 * abs(cost.n) * 10000 + abs(cost.dd)) // (2 * abs(cost.dd))) END
            * 0.0001 AS DECIMAL(20,4)) AS cost_per_km,
       COALESCE(vol.deliveries, 0) AS deliveries,
       CAST(CASE WHEN vol.deliveries > 0 THEN ((20000 * vol.on_time + vol.deliveries) // (2 * vol.deliveries)) END * 0.01 AS DECIMAL(7,2)) AS on_time_rate_pct,
       COALESCE(dl.days, 0) AS delay_days
FROM lanes l
LEFT JOIN vol ON l.origin_country IS NOT DISTINCT FROM vol.origin_country AND l.dest_country IS NOT DISTINCT FROM vol.dest_country
LEFT JOIN cost ON l.origin_country IS NOT DISTINCT FROM cost.origin_country AND l.dest_country IS NOT DISTINCT FROM cost.dest_country
LEFT JOIN dl ON l.origin_country IS NOT DISTINCT FROM dl.origin_country AND l.dest_country IS NOT DISTINCT FROM dl.dest_country
