-- Shipment rows delivered before dispatch. Rows are counted as stored.
SELECT 'actual_delivery before shipment_date' AS check_name, count(*) FILTER (WHERE actual_delivery < shipment_date) AS issue_count FROM shipments
