-- Sign fix, then cargo-type median, then the median of all weights after that step.
WITH s AS (SELECT DISTINCT ON (shipment_id) shipment_id, cargo_type, abs(weight_kg) AS w FROM shipments),
g AS (
  SELECT cargo_type, CAST(CAST(floor(quantile_cont(CAST(w * 100 AS BIGINT), 0.5) + 0.5) AS BIGINT) * 0.01 AS DECIMAL(10,2)) AS m
  FROM s WHERE w IS NOT NULL AND cargo_type IS NOT NULL GROUP BY cargo_type
),
f AS (SELECT s.shipment_id, s.cargo_type, COALESCE(s.w, g.m) AS w FROM s LEFT JOIN g ON s.cargo_type = g.cargo_type),
o AS (SELECT CAST(CAST(floor(quantile_cont(CAST(w * 100 AS BIGINT), 0.5) + 0.5) AS BIGINT) * 0.01 AS DECIMAL(10,2)) AS m FROM f WHERE w IS NOT NULL)
SELECT shipment_id, cargo_type, CAST(COALESCE(w, (SELECT m FROM o)) AS DECIMAL(10,2)) AS weight_kg FROM f
