-- Shipment rows heavier than 40,000 kg. Rows are counted as stored.
SELECT 'weight_kg > 40000 kg' AS check_name, count(*) FILTER (WHERE weight_kg > 40000) AS issue_count FROM shipments
