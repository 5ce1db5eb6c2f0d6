-- Routes whose distance is 0, negative or missing. Rows are counted as stored.
SELECT 'routes with distance <= 0' AS check_name, count(*) FILTER (WHERE distance_km IS NULL OR distance_km <= 0) AS issue_count FROM routes
