-- Shipment rows promised before dispatch. Rows are counted as stored.
SELECT 'expected_delivery before shipment_date' AS check_name, count(*) FILTER (WHERE expected_delivery < shipment_date) AS issue_count FROM shipments
