-- Negative weights made positive; every stored row kept.
SELECT shipment_id, carrier_id, route_id, shipment_date,
       CASE WHEN weight_kg < 0 THEN abs(weight_kg) ELSE weight_kg END AS weight_kg,
       volume_m3, cargo_type, expected_delivery, actual_delivery, status, created_at
FROM shipments
