-- Shipment rows whose route does not exist. Rows are counted as stored.
SELECT 'orphan route_id in shipments' AS check_name, count(*) AS issue_count
FROM shipments s WHERE NOT EXISTS (SELECT 1 FROM routes r WHERE r.route_id = s.route_id)
