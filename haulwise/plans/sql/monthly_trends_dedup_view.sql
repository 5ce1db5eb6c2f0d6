-- Monthly KPIs per carrier and lane with one delay summary per shipment, so
-- nothing repeats per delay. delay_incidents counts each shipment's delays once;
-- delay days and cost repeat once per cost row. Ratios use exact integer rounding.
WITH s AS (SELECT DISTINCT ON (shipment_id) * FROM shipments),
d AS (
  SELECT shipment_id, count(*) AS n, sum(delay_days) AS days, sum(COALESCE(delay_cost, 0)) AS cost
  FROM (SELECT DISTINCT ON (delay_id) * FROM delays) GROUP BY shipment_id
),
co AS (
  SELECT *, CAST(fuel_cost + toll_cost + labour_cost + other_cost AS DECIMAL(10,2)) AS total_cost,
         row_number() OVER (PARTITION BY shipment_id ORDER BY cost_id) AS cost_rank
  FROM costs
),
mb AS (
  SELECT CAST(date_trunc('month', s.shipment_date) AS DATE) AS month,
         CAST(year(s.shipment_date) AS INTEGER) AS year,
         CAST(month(s.shipment_date) AS INTEGER) AS month_num,
         c.carrier_id, c.carrier_name, c.carrier_type, r.route_type, r.origin_country, r.dest_country,
         count(s.shipment_id) AS shipment_count,
         sum(s.weight_kg) AS total_weight_kg,
         sum(co.total_cost) AS total_cost,
         CAST(sum(co.total_cost) * 100 AS HUGEINT) AS cost_cents,
         CAST(count(co.total_cost) AS HUGEINT) AS cost_n,
         sum(co.fuel_cost) AS total_fuel_cost,
         sum(co.toll_cost) AS total_toll_cost,
         sum(co.labour_cost) AS total_labour_cost,
         sum(co.other_cost) AS total_other_cost,
         CAST(sum(r.distance_km) * 100 AS HUGEINT) AS dist_cents,
         count(*) FILTER (WHERE s.status = 'delivered') AS delivered_count,
         count(*) FILTER (WHERE s.status = 'delivered' AND s.actual_delivery <= s.expected_delivery) AS on_time_count,
         count(*) FILTER (WHERE s.status = 'delivered' AND s.actual_delivery > s.expected_delivery) AS late_count,
         count(*) FILTER (WHERE s.status = 'cancelled') AS cancelled_count,
         sum(CASE WHEN co.cost_rank = 1 THEN COALESCE(d.n, 0) ELSE 0 END) AS delay_incidents,
         sum(COALESCE(d.days, 0)) AS total_delay_days,
         sum(COALESCE(d.cost, 0)) AS total_delay_cost
  FROM s
  JOIN carriers c ON s.carrier_id = c.carrier_id
  JOIN routes r ON s.route_id = r.route_id
  JOIN co ON s.shipment_id = co.shipment_id
  LEFT JOIN d ON s.shipment_id = d.shipment_id
  GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
),
lagged AS (
  SELECT *, lag(total_cost) OVER (PARTITION BY carrier_id, route_type
                                  ORDER BY month, origin_country, dest_country) AS prev_month_cost
  FROM mb
)
SELECT month, year, month_num, carrier_id, carrier_name, carrier_type, route_type,
       origin_country, dest_country, shipment_count, total_weight_kg, total_cost,
       CAST(CASE WHEN cost_n > 0 THEN sign(cost_cents) * ((2 * abs(cost_cents) * 10000 + cost_n) // (2 * cost_n)) END
            * 0.000001 AS DECIMAL(14,6)) AS avg_cost_per_shipment,
       total_fuel_cost, total_toll_cost, total_labour_cost, total_other_cost,
       CAST(CASE WHEN dist_cents <> 0 THEN sign(cost_cents) * sign(dist_cents)
                 * ((2 * abs(cost_cents) * 10000 + abs(dist_cents)) // (2 * abs(dist_cents))) END
            * 0.0001 AS DECIMAL(20,4)) AS avg_cost_per_km,
       delivered_count, on_time_count, late_count, cancelled_count, delay_incidents,
       total_delay_days, total_delay_cost,
       CAST(CASE WHEN delivered_count > 0 THEN (20000 * CAST(on_time_count AS HUGEINT) + delivered_count)
            // (2 * delivered_count) END * 0.01 AS DECIMAL(7,2)) AS on_time_rate_pct,
       CAST(CASE WHEN delivered_count > 0 THEN (20000 * CAST(late_count AS HUGEINT) + delivered_count)
            // (2 * delivered_count) END * 0.01 AS DECIMAL(7,2)) AS late_rate_pct,
       CAST(CASE WHEN shipment_count > 0 THEN (20000 * CAST(cancelled_count AS HUGEINT) + shipment_count)
            // (2 * shipment_count) END * 0.01 AS DECIMAL(7,2)) AS cancellation_rate_pct,
       prev_month_cost,
       CAST(CASE WHEN prev_month_cost <> 0 THEN
              sign(CAST((total_cost - prev_month_cost) * 100 AS HUGEINT)) * sign(CAST(prev_month_cost * 100 AS HUGEINT))
              * ((2 * abs(CAST((total_cost - prev_month_cost) * 100 AS HUGEINT)) * 10000
                  + abs(CAST(prev_month_cost * 100 AS HUGEINT)))
                 // (2 * abs(CAST(prev_month_cost * 100 AS HUGEINT)))) END
            * 0.01 AS DECIMAL(20,2)) AS mom_cost_change_pct
FROM lagged
