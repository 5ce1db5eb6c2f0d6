-- Key values stored more than once, and NULL keys, for the six unique keys.
SELECT 'carriers' AS table_name, 'carrier_id' AS column_name, carrier_id AS value, count(*) AS row_count
  FROM carriers GROUP BY carrier_id HAVING count(*) > 1 OR carrier_id IS NULL
UNION ALL SELECT 'routes', 'route_id', route_id, count(*) FROM routes GROUP BY route_id HAVING count(*) > 1 OR route_id IS NULL
UNION ALL SELECT 'shipments', 'shipment_id', shipment_id, count(*) FROM shipments GROUP BY shipment_id HAVING count(*) > 1 OR shipment_id IS NULL
UNION ALL SELECT 'costs', 'cost_id', cost_id, count(*) FROM costs GROUP BY cost_id HAVING count(*) > 1 OR cost_id IS NULL
UNION ALL SELECT 'delays', 'delay_id', delay_id, count(*) FROM delays GROUP BY delay_id HAVING count(*) > 1 OR delay_id IS NULL
UNION ALL SELECT 'costs', 'shipment_id', shipment_id, count(*) FROM costs GROUP BY shipment_id HAVING count(*) > 1 OR shipment_id IS NULL
