-- Delivered rows without a delivery date take the expected date.
SELECT shipment_id, carrier_id, route_id, shipment_date, weight_kg, volume_m3, cargo_type, expected_delivery,
       CASE WHEN status = 'delivered' AND actual_delivery IS NULL THEN expected_delivery ELSE actual_delivery END AS actual_delivery,
       status, created_at
FROM shipments
