-- Measures per route type: routes of the type, their shipments, costs and delays.
WITH s AS (SELECT DISTINCT ON (shipment_id) * FROM shipments),
co AS (
  SELECT shipment_id, sum(CAST(fuel_cost + toll_cost + labour_cost + other_cost AS DECIMAL(10,2))) AS t
  FROM costs GROUP BY shipment_id
),
f AS (SELECT s.*, co.t, CAST(year(s.shipment_date) AS INTEGER) AS year FROM s LEFT JOIN co ON s.shipment_id = co.shipment_id),
fr AS (SELECT f.*, r.route_type FROM f JOIN routes r ON f.route_id = r.route_id),
dd AS (SELECT r.route_type, sum(d.delay_days) AS delay_days
       FROM (SELECT DISTINCT ON (delay_id) * FROM delays) d JOIN s ON d.shipment_id = s.shipment_id
       JOIN routes r ON s.route_id = r.route_id GROUP BY r.route_type),
g AS (SELECT route_type, sum(t) AS total_cost,
         count(*) FILTER (WHERE lower(status) IS DISTINCT FROM 'cancelled') AS shipment_count,
         count(*) FILTER (WHERE lower(status) = 'delivered') AS delivered_count,
         count(*) FILTER (WHERE lower(status) = 'delivered' AND (actual_delivery IS NULL
                          OR (expected_delivery IS NOT NULL AND actual_delivery <= expected_delivery))) AS on_time_count,
         count(*) FILTER (WHERE lower(status) = 'delivered' AND actual_delivery IS NOT NULL
                          AND (expected_delivery IS NULL OR actual_delivery > expected_delivery)) AS late_count
  FROM fr GROUP BY route_type),
x AS (SELECT t.route_type, t.dist, g.* EXCLUDE (route_type), dd.delay_days
      FROM (SELECT route_type, sum(distance_km) AS dist FROM routes GROUP BY route_type) t
      LEFT JOIN g ON t.route_type IS NOT DISTINCT FROM g.route_type
      LEFT JOIN dd ON t.route_type IS NOT DISTINCT FROM dd.route_type)
SELECT route_type, total_cost,
       CAST(CASE WHEN total_cost IS NULL THEN NULL
                 WHEN COALESCE(dist, 0) = 0 THEN 0
                 ELSE sign(CAST(total_cost * 100 AS HUGEINT)) * sign(CAST(dist * 100 AS HUGEINT))
                      * ((2 * abs(CAST(total_cost * 100 AS HUGEINT)) * 1000000 + abs(CAST(dist * 100 AS HUGEINT)))
                         // (2 * abs(CAST(dist * 100 AS HUGEINT)))) * 0.000001 END AS DECIMAL(20,6)) AS avg_cost_per_km,
       COALESCE(shipment_count, 0) AS shipment_count,
       COALESCE(delivered_count, 0) AS delivered_count,
       COALESCE(on_time_count, 0) AS on_time_count,
       CAST(CASE WHEN COALESCE(delivered_count, 0) = 0 THEN 0
                 ELSE ((200000000 * CAST(on_time_count AS HUGEINT) + delivered_count) // (2 * delivered_count)) * 0.000001 END
            AS DECIMAL(20,6)) AS on_time_rate_pct,
       CAST(CASE WHEN COALESCE(delivered_count, 0) = 0 THEN 0
                 ELSE ((200000000 * CAST(late_count AS HUGEINT) + delivered_count) // (2 * delivered_count)) * 0.000001 END
            AS DECIMAL(20,6)) AS delay_rate_pct,
       delay_days
FROM x
