-- The cut of each regular series that leaves the least squared distance from its parts' means.
WITH loaded AS (SELECT series, day, sum(units) AS units FROM daily_units GROUP BY series, day),
regular AS (
    SELECT series FROM loaded GROUP BY series
    HAVING max(day) - min(day) + 1 = count(*) AND count(units) = count(*) AND count(*) >= 28
), cuts AS (
    SELECT a.series, a.day AS shift_day, avg(b.units) FILTER (WHERE b.day < a.day) AS mean_before,
           avg(b.units) FILTER (WHERE b.day >= a.day) AS mean_after,
           coalesce(var_pop(b.units) FILTER (WHERE b.day < a.day) * count(*) FILTER (WHERE b.day < a.day), 0)
           + var_pop(b.units) FILTER (WHERE b.day >= a.day) * count(*) FILTER (WHERE b.day >= a.day) AS squares,
           var_pop(b.units) * count(*) AS whole
    FROM loaded a JOIN loaded b USING (series) JOIN regular USING (series)
    GROUP BY a.series, a.day
    HAVING count(*) FILTER (WHERE b.day < a.day) >= 14 AND count(*) FILTER (WHERE b.day >= a.day) >= 14
)
SELECT series, shift_day, mean_before, mean_after,
       CASE WHEN whole > 0 THEN 1 - squares / whole ELSE 0 END AS explained
FROM (SELECT *, min(squares) OVER (PARTITION BY series) AS least FROM cuts)
QUALIFY row_number() OVER (PARTITION BY series ORDER BY squares > 1.000000001 * least, shift_day) = 1
