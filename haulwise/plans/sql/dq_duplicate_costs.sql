-- shipment_ids with more than one cost row. Rows are counted as stored.
SELECT 'duplicate cost rows (same shipment_id)' AS check_name, count(*) AS issue_count
FROM (SELECT shipment_id FROM costs GROUP BY shipment_id HAVING count(*) > 1)
