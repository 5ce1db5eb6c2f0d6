-- Shipments of inactive carriers move to the lowest active carrier of the same type, if any.
WITH rep AS (
  SELECT o.carrier_id AS old_id,
         (SELECT min(n.carrier_id) FROM carriers n WHERE n.is_active = true AND n.carrier_type = o.carrier_type) AS new_id
  FROM carriers o WHERE o.is_active = false
)
SELECT s.shipment_id, COALESCE(rep.new_id, s.carrier_id) AS carrier_id, s.route_id, s.shipment_date, s.weight_kg,
       s.volume_m3, s.cargo_type, s.expected_delivery, s.actual_delivery, s.status, s.created_at
FROM shipments s LEFT JOIN rep ON s.carrier_id = rep.old_id
