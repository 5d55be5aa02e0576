"""What a daily series hides from its forecast: moves to a new level, and single odd days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanlens.operators.timeseries import regular_series

SHORTEST_PART = 14
# Sums of squares closer than this (relative to the least one) are a tie.
TIE = 1e-9
# Rounding left in a sum of squares, relative to the squares of the whole series.
ROUNDING = 1e-13
# A spread below this share of the mean units is rounding, not spread.
LEAST_SPREAD = 1e-6


def level_shift(loaded: DataFrame, shortest_part: int = SHORTEST_PART) -> DataFrame:
    """The day on which each regular series best splits into two levels.

    Every cut that leaves ``shortest_part`` days on both sides is weighed by the squared
    distances of the days from the mean of their own part.  With units measured from the
    series' mean, a running sum gives that for all cuts at once: a cut after k of n days whose
    first part sums to s takes s^2 n / (k (n - k)) off the squares of the whole series.  The
    cut with the least squares wins, the earliest of equal ones; ``explained`` is the share it
    takes off (0 for a constant series).  Shorter series give no row.
    """
    whole = Window.partitionBy("series")
    so_far = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days, before = F.count(F.lit(1)).over(whole), F.count(F.lit(1)).over(so_far)
    constant = F.min("units").over(whole) == F.max("units").over(whole)
    centred = (regular_series(loaded)
               .withColumn("offset", F.when(constant, 0.0)
                           .otherwise(F.col("units") - F.avg("units").over(whole))))
    squares = F.sum(F.col("offset") * F.col("offset")).over(whole)
    first_part = F.sum("offset").over(so_far)
    cuts = (centred.withColumns({"days": days, "before": before, "squares": squares,
                                 "first_part": first_part})
            .withColumn("allowed", (F.col("before") >= shortest_part)
                        & (F.col("days") - F.col("before") >= shortest_part))
            .withColumn("left", F.when(F.col("allowed"), F.greatest(
                F.lit(0.0), F.col("squares") - F.col("first_part") * F.col("first_part")
                * F.col("days") / (F.col("before") * (F.col("days") - F.col("before")))))))
    least = F.min("left").over(whole)
    best = F.col("left") <= least * (1 + TIE) + F.col("squares") * ROUNDING
    chosen = (cuts.withColumn("least", least)
              .withColumn("shift_day", F.min(F.when(best, F.col("day"))).over(whole))
              .where(F.col("shift_day").isNotNull()))
    late = F.col("day") >= F.col("shift_day")
    return (chosen.groupBy("series", "shift_day")
            .agg(F.avg(F.when(~late, F.col("units"))).alias("mean_before"),
                 F.avg(F.when(late, F.col("units"))).alias("mean_after"),
                 F.coalesce(1 - F.try_divide(F.max("least"), F.max("squares")), F.lit(0.0))
                 .alias("explained")))


def spike_days(components: DataFrame, k: float = 5) -> DataFrame:
    """Days whose remainder lies far from its series' usual one.

    ``components`` holds series, day, units, seasonal, trend and remainder.  The usual
    remainder is the median and the usual distance the median distance from it, which a few
    spikes do not move.  A day counts beyond ``k`` usual distances.
    """
    whole = Window.partitionBy("series")
    centred = components.withColumn("centre", F.median("remainder").over(whole))
    away = F.abs(F.col("remainder") - F.col("centre"))
    spread = (centred.withColumn("away", away)
              .withColumns({"spread": F.median("away").over(whole),
                            "size": F.avg(F.abs("units")).over(whole)}))
    expected = F.col("seasonal") + F.col("trend") + F.col("centre")
    return (spread.where((F.col("spread") > LEAST_SPREAD * F.col("size"))
                         & (F.col("away") > k * F.col("spread")))
            .select("series", "day", "units", expected.alias("expected"),
                    (F.col("units") - expected).alias("excess")))
