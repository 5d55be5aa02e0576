-- One value per series and day: the sum of its non-null units, null when all are null.
SELECT series, day, sum(units) AS units FROM daily_units GROUP BY series, day
