-- Delivered shipment rows without a delivery date. Rows are counted as stored.
SELECT 'delivered but no actual_delivery' AS check_name, count(*) FILTER (WHERE status = 'delivered' AND actual_delivery IS NULL) AS issue_count FROM shipments
