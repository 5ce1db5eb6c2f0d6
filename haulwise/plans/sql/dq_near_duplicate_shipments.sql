-- Groups of shipment rows equal in carrier, route, date and weight. Rows are counted as stored.
SELECT 'near-duplicate shipments' AS check_name, count(*) AS issue_count
FROM (SELECT 1 FROM shipments GROUP BY carrier_id, route_id, shipment_date, weight_kg HAVING count(*) > 1)
