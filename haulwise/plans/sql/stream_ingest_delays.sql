-- The delays table after ingestion: each delay_id once, columns as stored.
SELECT DISTINCT ON (delay_id) * FROM delays
