-- Shipment rows numbered in load order (load time, then shipment_id).
SELECT row_number() OVER (ORDER BY created_at, shipment_id) AS load_id, * FROM shipments
