-- Cost rows with any negative component. Rows are counted as stored.
SELECT 'negative cost components' AS check_name,
       count(*) FILTER (WHERE fuel_cost < 0 OR toll_cost < 0 OR labour_cost < 0 OR other_cost < 0) AS issue_count
FROM costs
