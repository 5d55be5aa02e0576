-- Units per series from 2023-07-01 to the end of the data (0 when none).
WITH loaded AS (SELECT series, day, sum(units) AS units FROM daily_units GROUP BY series, day)
SELECT series, coalesce(sum(units) FILTER (WHERE day >= DATE '2023-07-01'), 0.0) AS actual_to_date
FROM loaded GROUP BY series
