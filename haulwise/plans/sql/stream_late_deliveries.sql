-- One row per shipment delivered after its promised day.
SELECT DISTINCT ON (shipment_id) shipment_id, carrier_id, expected_delivery, actual_delivery,
       CAST(actual_delivery - expected_delivery AS INTEGER) AS days_late
FROM shipments
WHERE status = 'delivered' AND actual_delivery IS NOT NULL AND expected_delivery IS NOT NULL
  AND actual_delivery > expected_delivery
