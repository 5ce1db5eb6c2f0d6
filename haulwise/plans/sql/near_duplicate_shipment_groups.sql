-- Groups of stored shipment rows equal in carrier, route, date and weight.
SELECT carrier_id, route_id, shipment_date, weight_kg, count(*) AS row_count,
       count(DISTINCT shipment_id) AS distinct_ids, min(shipment_id) AS first_shipment_id
FROM shipments GROUP BY carrier_id, route_id, shipment_date, weight_kg HAVING count(*) > 1
