-- Cost component sums and shares per transport mode.
WITH s AS (SELECT DISTINCT ON (shipment_id) * FROM shipments),
g AS (
  SELECT c.carrier_type, count(*) AS cost_rows, sum(co.fuel_cost) AS fuel, sum(co.toll_cost) AS toll,
         sum(co.labour_cost) AS labour, sum(co.other_cost) AS other
  FROM costs co JOIN s ON co.shipment_id = s.shipment_id JOIN carriers c ON s.carrier_id = c.carrier_id
  GROUP BY 1
),
h AS (SELECT *, CAST((fuel + toll + labour + other) * 100 AS HUGEINT) AS w FROM g)
SELECT carrier_type, cost_rows, fuel, toll, labour, other,
       CAST(CASE WHEN w <> 0 THEN sign(CAST(fuel * 100 AS HUGEINT)) * sign(w) * ((2 * abs(CAST(fuel * 100 AS HUGEINT)) * 10000 + abs(w)) // (2 * abs(w))) END * 0.01 AS DECIMAL(20,2)) AS fuel_pct,
       CAST(CASE WHEN w <> 0 THEN sign(CAST(toll * 100 AS HUGEINT)) * sign(w) * ((2 * abs(CAST(toll * 100 AS HUGEINT)) * 10000 + abs(w)) // (2 * abs(w))) END * 0.01 AS DECIMAL(20,2)) AS toll_pct,
       CAST(CASE WHEN w <> 0 THEN sign(CAST(labour * 100 AS HUGEINT)) * sign(w) * ((2 * abs(CAST(labour * 100 AS HUGEINT)) * 10000 + abs(w)) // (2 * abs(w))) END * 0.01 AS DECIMAL(20,2)) AS labour_pct,
       CAST(CASE WHEN w <> 0 THEN sign(CAST(other * 100 AS HUGEINT)) * sign(w) * ((2 * abs(CAST(other * 100 AS HUGEINT)) * 10000 + abs(w)) // (2 * abs(w))) END * 0.01 AS DECIMAL(20,2)) AS other_pct
FROM h
