-- One row per stored row and broken declared rule of the five tables.
WITH r AS (
  SELECT 'carriers' AS table_name, carrier_id AS row_id, unnest(list_filter([
    CASE WHEN carrier_id IS NULL THEN 'carrier_id:not_null' END,
    CASE WHEN carrier_name IS NULL THEN 'carrier_name:not_null' END,
    CASE WHEN country_code IS NULL THEN 'country_code:not_null' END,
    CASE WHEN carrier_type IS NULL THEN 'carrier_type:not_null' END,
    CASE WHEN is_active IS NULL THEN 'is_active:not_null' END,
    CASE WHEN created_at IS NULL THEN 'created_at:not_null' END,
    CASE WHEN carrier_type NOT IN ('road', 'rail', 'air', 'sea') THEN 'carrier_type:allowed' END,
    CASE WHEN length(carrier_name) > 100 THEN 'carrier_name:length' END,
    CASE WHEN length(contact_email) > 150 THEN 'contact_email:length' END,
    CASE WHEN length(country_code) > 2 THEN 'country_code:length' END], lambda x: x IS NOT NULL)) AS rule
  FROM carriers
  UNION ALL
  SELECT 'routes', route_id, unnest(list_filter([
    CASE WHEN route_id IS NULL THEN 'route_id:not_null' END,
    CASE WHEN origin_city IS NULL THEN 'origin_city:not_null' END,
    CASE WHEN origin_country IS NULL THEN 'origin_country:not_null' END,
    CASE WHEN dest_city IS NULL THEN 'dest_city:not_null' END,
    CASE WHEN dest_country IS NULL THEN 'dest_country:not_null' END,
    CASE WHEN distance_km IS NULL THEN 'distance_km:not_null' END,
    CASE WHEN route_type IS NULL THEN 'route_type:not_null' END,
    CASE WHEN created_at IS NULL THEN 'created_at:not_null' END,
    CASE WHEN route_type NOT IN ('domestic', 'international') THEN 'route_type:allowed' END,
    CASE WHEN distance_km <= 0 THEN 'distance_km:range' END,
    CASE WHEN length(origin_city) > 100 THEN 'origin_city:length' END,
    CASE WHEN length(dest_city) > 100 THEN 'dest_city:length' END,
    CASE WHEN length(origin_country) > 2 THEN 'origin_country:length' END,
    CASE WHEN length(dest_country) > 2 THEN 'dest_country:length' END], lambda x: x IS NOT NULL))
  FROM routes
  UNION ALL
  SELECT 'shipments', shipment_id, unnest(list_filter([
    CASE WHEN shipment_id IS NULL THEN 'shipment_id:not_null' END,
    CASE WHEN carrier_id IS NULL THEN 'carrier_id:not_null' END,
    CASE WHEN route_id IS NULL THEN 'route_id:not_null' END,
    CASE WHEN shipment_date IS NULL THEN 'shipment_date:not_null' END,
    CASE WHEN weight_kg IS NULL THEN 'weight_kg:not_null' END,
    CASE WHEN cargo_type IS NULL THEN 'cargo_type:not_null' END,
    CASE WHEN expected_delivery IS NULL THEN 'expected_delivery:not_null' END,
    CASE WHEN status IS NULL THEN 'status:not_null' END,
    CASE WHEN created_at IS NULL THEN 'created_at:not_null' END,
    CASE WHEN cargo_type NOT IN ('general', 'refrigerated', 'hazardous', 'fragile', 'oversized') THEN 'cargo_type:allowed' END,
    CASE WHEN status NOT IN ('in_transit', 'delivered', 'cancelled', 'lost') THEN 'status:allowed' END,
    CASE WHEN weight_kg <= 0 THEN 'weight_kg:range' END], lambda x: x IS NOT NULL))
  FROM shipments
  UNION ALL
  SELECT 'costs', cost_id, unnest(list_filter([
    CASE WHEN cost_id IS NULL THEN 'cost_id:not_null' END,
    CASE WHEN shipment_id IS NULL THEN 'shipment_id:not_null' END,
    CASE WHEN fuel_cost IS NULL THEN 'fuel_cost:not_null' END,
    CASE WHEN toll_cost IS NULL THEN 'toll_cost:not_null' END,
    CASE WHEN labour_cost IS NULL THEN 'labour_cost:not_null' END,
    CASE WHEN other_cost IS NULL THEN 'other_cost:not_null' END,
    CASE WHEN currency IS NULL THEN 'currency:not_null' END,
    CASE WHEN recorded_at IS NULL THEN 'recorded_at:not_null' END,
    CASE WHEN fuel_cost < 0 THEN 'fuel_cost:range' END,
    CASE WHEN toll_cost < 0 THEN 'toll_cost:range' END,
    CASE WHEN labour_cost < 0 THEN 'labour_cost:range' END,
    CASE WHEN other_cost < 0 THEN 'other_cost:range' END,
    CASE WHEN length(currency) > 3 THEN 'currency:length' END], lambda x: x IS NOT NULL))
  FROM costs
  UNION ALL
  SELECT 'delays', delay_id, unnest(list_filter([
    CASE WHEN delay_id IS NULL THEN 'delay_id:not_null' END,
    CASE WHEN shipment_id IS NULL THEN 'shipment_id:not_null' END,
    CASE WHEN delay_days IS NULL THEN 'delay_days:not_null' END,
    CASE WHEN delay_reason IS NULL THEN 'delay_reason:not_null' END,
    CASE WHEN reported_at IS NULL THEN 'reported_at:not_null' END,
    CASE WHEN delay_reason NOT IN ('weather', 'customs', 'mechanical', 'traffic', 'strike', 'recipient_absent', 'address_error', 'other') THEN 'delay_reason:allowed' END,
    CASE WHEN delay_days <= 0 THEN 'delay_days:range' END,
    CASE WHEN delay_cost < 0 THEN 'delay_cost:range' END], lambda x: x IS NOT NULL))
  FROM delays
)
SELECT table_name, row_id, rule FROM r
