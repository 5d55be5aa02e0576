-- Every day from each series' first to last day; missing or null days are 0 and marked filled.
WITH loaded AS (SELECT series, day, sum(units) AS units FROM daily_units GROUP BY series, day),
spans AS (SELECT series, min(day) AS lo, max(day) AS hi FROM loaded GROUP BY series),
calendar AS (
    SELECT series, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM spans
)
SELECT c.series, c.day, coalesce(l.units, 0.0) AS units, l.units IS NULL AS filled
FROM calendar c LEFT JOIN loaded l ON c.series = l.series AND c.day = l.day
