-- Rows written per raw table: every row as read.
SELECT 'carriers' AS table_name, count(*) AS row_count FROM carriers
UNION ALL SELECT 'routes', count(*) FROM routes
UNION ALL SELECT 'shipments', count(*) FROM shipments
UNION ALL SELECT 'costs', count(*) FROM costs
UNION ALL SELECT 'delays', count(*) FROM delays
