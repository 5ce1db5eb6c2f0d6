-- Cargo above 35,000 kg becomes oversized; NULL cargo types stay NULL.
SELECT shipment_id, carrier_id, route_id, shipment_date, weight_kg, volume_m3,
       CASE WHEN weight_kg > 35000 AND cargo_type IS NOT NULL THEN 'oversized' ELSE cargo_type END AS cargo_type,
       expected_delivery, actual_delivery, status, created_at
FROM shipments
