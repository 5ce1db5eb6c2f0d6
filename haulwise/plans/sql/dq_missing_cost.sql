-- Non-cancelled shipment rows without any cost row. Rows are counted as stored.
SELECT 'shipments without cost record' AS check_name, count(*) AS issue_count FROM shipments s
WHERE s.status <> 'cancelled' AND NOT EXISTS (SELECT 1 FROM costs c WHERE c.shipment_id = s.shipment_id)
