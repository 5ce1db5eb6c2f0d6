-- Each cause's percentage of all delay days over distinct delays.
WITH d AS (SELECT DISTINCT ON (delay_id) * FROM delays),
g AS (SELECT delay_reason, sum(delay_days) AS delay_days FROM d GROUP BY delay_reason)
SELECT delay_reason, delay_days,
       CASE WHEN (SELECT sum(delay_days) FROM g) = 0 THEN NULL
            ELSE 100.0 * delay_days / (SELECT sum(delay_days) FROM g) END AS share_pct
FROM g
