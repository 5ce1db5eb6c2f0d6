-- Count, smallest and largest negative weight over stored rows.
SELECT 'negative weight_kg' AS check_name, count(*) AS issue_count, min(weight_kg) AS min_val, max(weight_kg) AS max_val
FROM shipments WHERE weight_kg < 0
