-- The lowest cost_id per shipment_id, all columns as stored.
SELECT * FROM costs WHERE cost_id IN (SELECT min(cost_id) FROM costs GROUP BY shipment_id)
