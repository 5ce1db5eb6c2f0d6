-- Delay days, cost and incidents per cause over distinct delays, plus a totals row.
WITH d AS (SELECT DISTINCT ON (delay_id) * FROM delays)
SELECT delay_reason, sum(delay_days) AS delay_days, sum(delay_cost) AS delay_cost, count(*) AS incidents, false AS is_total
FROM d GROUP BY delay_reason
UNION ALL
SELECT NULL, sum(delay_days), sum(delay_cost), count(*), true FROM d
