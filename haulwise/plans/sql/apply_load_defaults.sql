WITH named AS (
  SELECT *, list_transform(coalesce(columns_sent, []), lambda n: lower(n)) AS names FROM booking_feed
), filled AS (
  SELECT booking_id,
    CASE WHEN list_contains(names, 'carrier_id') THEN carrier_id END AS carrier_id,
    CASE WHEN list_contains(names, 'route_id') THEN route_id END AS route_id,
    CASE WHEN list_contains(names, 'shipment_date') THEN shipment_date END AS shipment_date,
    CASE WHEN list_contains(names, 'weight_kg') THEN weight_kg END AS weight_kg,
    CASE WHEN list_contains(names, 'volume_m3') THEN volume_m3 END AS volume_m3,
    CASE WHEN list_contains(names, 'cargo_type') THEN cargo_type ELSE 'general' END AS cargo_type,
    CASE WHEN list_contains(names, 'expected_delivery') THEN expected_delivery END AS expected_delivery,
    CASE WHEN list_contains(names, 'status') THEN status ELSE 'in_transit' END AS status,
    CASE WHEN list_contains(names, 'fuel_cost') THEN fuel_cost END AS fuel_cost,
    CASE WHEN list_contains(names, 'toll_cost') THEN toll_cost ELSE 0 END AS toll_cost,
    CASE WHEN list_contains(names, 'labour_cost') THEN labour_cost END AS labour_cost,
    CASE WHEN list_contains(names, 'other_cost') THEN other_cost ELSE 0 END AS other_cost,
    CASE WHEN list_contains(names, 'currency') THEN currency ELSE 'EUR' END AS currency,
    CASE WHEN list_contains(names, 'created_at') THEN created_at ELSE loaded_at END AS created_at
  FROM named
)
SELECT *, fuel_cost + toll_cost + labour_cost + other_cost AS total_cost FROM filled
