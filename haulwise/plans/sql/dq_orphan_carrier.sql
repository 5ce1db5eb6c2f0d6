-- Shipment rows whose carrier does not exist. Rows are counted as stored.
SELECT 'orphan carrier_id in shipments' AS check_name, count(*) AS issue_count
FROM shipments s WHERE NOT EXISTS (SELECT 1 FROM carriers c WHERE c.carrier_id = s.carrier_id)
