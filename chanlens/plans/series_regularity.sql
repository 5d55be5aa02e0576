-- Spacing, length and nulls per series; the first failing check names the status.
WITH loaded AS (SELECT series, day, sum(units) AS units FROM daily_units GROUP BY series, day),
prof AS (
    SELECT series, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
           count(*) FILTER (WHERE units IS NULL) AS null_days
    FROM loaded GROUP BY series
)
SELECT series, first_day, last_day, days,
       (last_day - first_day) + 1 - days AS missing_days, null_days,
       CASE WHEN (last_day - first_day) + 1 - days > 0 THEN 'gaps'
            WHEN null_days > 0 THEN 'nulls'
            WHEN days < 14 THEN 'short' ELSE 'ok' END AS status
FROM prof
