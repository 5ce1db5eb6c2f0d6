-- Per-cause totals over distinct delays.
SELECT delay_reason, count(*) AS incidents, sum(delay_days) AS delay_days, sum(delay_cost) AS delay_cost
FROM (SELECT DISTINCT ON (delay_id) * FROM delays) GROUP BY delay_reason
