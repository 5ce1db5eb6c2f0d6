-- Cost rows and totals per dispatch month of their (known) shipment.
WITH s AS (SELECT DISTINCT ON (shipment_id) shipment_id, shipment_date FROM shipments)
SELECT CAST(date_trunc('month', s.shipment_date) AS DATE) AS month, count(*) AS cost_rows,
       sum(CAST(c.fuel_cost + c.toll_cost + c.labour_cost + c.other_cost AS DECIMAL(10,2))) AS total_cost
FROM (SELECT DISTINCT ON (cost_id) * FROM costs) c JOIN s ON c.shipment_id = s.shipment_id
GROUP BY 1
