-- Shipment rows without a weight. Rows are counted as stored.
SELECT 'shipments.weight_kg IS NULL' AS check_name, count(*) FILTER (WHERE weight_kg IS NULL) AS issue_count FROM shipments
