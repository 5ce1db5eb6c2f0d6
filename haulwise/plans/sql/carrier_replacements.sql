-- For each inactive carrier, the lowest active carrier_id of the same type.
SELECT o.carrier_id AS old_carrier_id, o.carrier_type,
       (SELECT min(n.carrier_id) FROM carriers n WHERE n.is_active = true AND n.carrier_type = o.carrier_type) AS new_carrier_id
FROM carriers o WHERE o.is_active = false
