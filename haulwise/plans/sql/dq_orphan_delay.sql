-- Delay rows whose shipment does not exist. Rows are counted as stored.
SELECT 'orphan shipment_id in delays' AS check_name, count(*) AS issue_count
FROM delays d WHERE NOT EXISTS (SELECT 1 FROM shipments s WHERE s.shipment_id = d.shipment_id)
