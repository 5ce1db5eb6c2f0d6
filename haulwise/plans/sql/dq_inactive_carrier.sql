-- Shipment rows of inactive carriers. Rows are counted as stored.
SELECT 'shipments with inactive carrier' AS check_name, count(*) AS issue_count
FROM shipments s JOIN carriers c ON s.carrier_id = c.carrier_id WHERE c.is_active = false
