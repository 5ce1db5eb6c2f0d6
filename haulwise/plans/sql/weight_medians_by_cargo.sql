-- Exact median weight per cargo type over unique shipments with signs corrected,
-- interpolated on integer cents and rounded half up.
WITH s AS (SELECT DISTINCT ON (shipment_id) cargo_type, abs(weight_kg) AS w FROM shipments)
SELECT cargo_type,
       CAST(CAST(floor(quantile_cont(CAST(w * 100 AS BIGINT), 0.5) + 0.5) AS BIGINT) * 0.01 AS DECIMAL(10,2)) AS median_weight,
       count(*) AS shipment_count
FROM s WHERE w IS NOT NULL GROUP BY cargo_type
