-- One-row raw quality overview; duplicated costs count shipment_ids with several rows.
SELECT (SELECT count(*) FROM shipments) AS total_shipments,
       (SELECT count(*) FILTER (WHERE weight_kg IS NULL) FROM shipments) AS null_weight,
       (SELECT count(*) FILTER (WHERE weight_kg < 0) FROM shipments) AS negative_weight,
       (SELECT count(*) FROM (SELECT shipment_id FROM costs GROUP BY shipment_id HAVING count(*) > 1)) AS dup_cost_groups,
       (SELECT count(*) FROM delays) AS total_delays,
       (SELECT count(*) FILTER (WHERE status = 'delivered') FROM shipments) AS delivered_count
