-- Deliveries before dispatch move to the day after dispatch.
SELECT shipment_id, carrier_id, route_id, shipment_date, weight_kg, volume_m3, cargo_type, expected_delivery,
       CASE WHEN actual_delivery < shipment_date THEN CAST(shipment_date + 1 AS DATE) ELSE actual_delivery END AS actual_delivery,
       status, created_at
FROM shipments
