-- Delay and shipment row pairs whose shipment was not late. Rows are counted as stored.
SELECT 'delays for non-late deliveries' AS check_name, count(*) AS issue_count
FROM delays d JOIN shipments s ON d.shipment_id = s.shipment_id
WHERE s.actual_delivery IS NULL OR s.actual_delivery <= s.expected_delivery
