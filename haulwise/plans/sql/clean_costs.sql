-- Lowest cost_id per shipment, then all-zero rows removed, with totals.
SELECT *, CAST(fuel_cost + toll_cost + labour_cost + other_cost AS DECIMAL(10,2)) AS total_cost
FROM costs
WHERE cost_id IN (SELECT min(cost_id) FROM costs GROUP BY shipment_id)
  AND NOT COALESCE(fuel_cost = 0 AND toll_cost = 0 AND labour_cost = 0 AND other_cost = 0, false)
