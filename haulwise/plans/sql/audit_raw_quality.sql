-- The sixteen audit checks over the raw tables, rows counted as stored.
SELECT 'shipments.weight_kg IS NULL' AS check_name, count(*) FILTER (WHERE weight_kg IS NULL) AS issue_count FROM shipments
UNION ALL SELECT 'delivered but no actual_delivery', count(*) FILTER (WHERE status = 'delivered' AND actual_delivery IS NULL) FROM shipments
UNION ALL SELECT 'shipments without cost record', count(*) FROM shipments s
  LEFT JOIN (SELECT DISTINCT shipment_id FROM costs) c ON s.shipment_id = c.shipment_id
  WHERE c.shipment_id IS NULL AND s.status <> 'cancelled'
UNION ALL SELECT 'routes with distance <= 0', count(*) FILTER (WHERE distance_km IS NULL OR distance_km <= 0) FROM routes
UNION ALL SELECT 'negative weight_kg', count(*) FILTER (WHERE weight_kg < 0) FROM shipments
UNION ALL SELECT 'weight_kg > 40000 kg', count(*) FILTER (WHERE weight_kg > 40000) FROM shipments
UNION ALL SELECT 'negative cost components', count(*) FILTER (WHERE fuel_cost < 0 OR toll_cost < 0 OR labour_cost < 0 OR other_cost < 0) FROM costs
UNION ALL SELECT 'actual_delivery before shipment_date', count(*) FILTER (WHERE actual_delivery < shipment_date) FROM shipments
UNION ALL SELECT 'expected_delivery before shipment_date', count(*) FILTER (WHERE expected_delivery < shipment_date) FROM shipments
UNION ALL SELECT 'duplicate cost rows (same shipment_id)', count(*) FROM (SELECT shipment_id FROM costs GROUP BY shipment_id HAVING count(*) > 1)
UNION ALL SELECT 'near-duplicate shipments', count(*) FROM (SELECT 1 FROM shipments GROUP BY carrier_id, route_id, shipment_date, weight_kg HAVING count(*) > 1)
UNION ALL SELECT 'orphan carrier_id in shipments', count(*) FROM shipments s WHERE NOT EXISTS (SELECT 1 FROM carriers c WHERE c.carrier_id = s.carrier_id)
UNION ALL SELECT 'orphan route_id in shipments', count(*) FROM shipments s WHERE NOT EXISTS (SELECT 1 FROM routes r WHERE r.route_id = s.route_id)
UNION ALL SELECT 'orphan shipment_id in delays', count(*) FROM delays d WHERE NOT EXISTS (SELECT 1 FROM shipments s WHERE s.shipment_id = d.shipment_id)
UNION ALL SELECT 'shipments with inactive carrier', count(*) FROM shipments s JOIN carriers c ON s.carrier_id = c.carrier_id WHERE c.is_active = false
UNION ALL SELECT 'delays for non-late deliveries', count(*) FROM delays d JOIN shipments s ON d.shipment_id = s.shipment_id
  WHERE s.actual_delivery IS NULL OR s.actual_delivery <= s.expected_delivery
