-- Measures for the carriers named like the three lowest carrier ids.
WITH sel AS (SELECT carrier_id FROM carriers WHERE carrier_name IN (SELECT carrier_name FROM carriers ORDER BY carrier_id LIMIT 3)),
s AS (SELECT DISTINCT ON (shipment_id) * FROM shipments WHERE carrier_id IN (SELECT carrier_id FROM sel)),
g AS (SELECT (SELECT sum(CAST(fuel_cost + toll_cost + labour_cost + other_cost AS DECIMAL(10,2))) FROM costs
              WHERE shipment_id IN (SELECT shipment_id FROM s)) AS total_cost,
         (SELECT sum(distance_km) FROM routes) AS dist,
         (SELECT sum(delay_days) FROM (SELECT DISTINCT ON (delay_id) * FROM delays)
          WHERE shipment_id IN (SELECT shipment_id FROM s)) AS delay_days,
         count(*) FILTER (WHERE lower(status) IS DISTINCT FROM 'cancelled') AS shipment_count,
         count(*) FILTER (WHERE lower(status) = 'delivered') AS delivered_count,
         count(*) FILTER (WHERE lower(status) = 'delivered' AND (actual_delivery IS NULL
                          OR (expected_delivery IS NOT NULL AND actual_delivery <= expected_delivery))) AS on_time_count,
         count(*) FILTER (WHERE lower(status) = 'delivered' AND actual_delivery IS NOT NULL
                          AND (expected_delivery IS NULL OR actual_delivery > expected_delivery)) AS late_count
  FROM s)
SELECT total_cost,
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
FROM g
