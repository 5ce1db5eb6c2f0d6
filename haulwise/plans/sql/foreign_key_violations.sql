-- Rows whose non-NULL reference has no parent key, one row per stored copy.
SELECT 'shipments' AS table_name, shipment_id AS id, 'carrier_id' AS column_name, carrier_id AS value
  FROM shipments s WHERE carrier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM carriers c WHERE c.carrier_id = s.carrier_id)
UNION ALL SELECT 'shipments', shipment_id, 'route_id', route_id
  FROM shipments s WHERE route_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM routes r WHERE r.route_id = s.route_id)
UNION ALL SELECT 'costs', cost_id, 'shipment_id', shipment_id
  FROM costs c WHERE shipment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shipments s WHERE s.shipment_id = c.shipment_id)
UNION ALL SELECT 'delays', delay_id, 'shipment_id', shipment_id
  FROM delays d WHERE shipment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shipments s WHERE s.shipment_id = d.shipment_id)
