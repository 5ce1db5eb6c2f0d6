-- The twenty shipment_ids with the most cost rows among those with several.
SELECT shipment_id, count(*) AS row_count FROM costs GROUP BY shipment_id HAVING count(*) > 1
ORDER BY row_count DESC, shipment_id LIMIT 20
