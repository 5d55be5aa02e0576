"""Forecasts of series with pre-sale days, whose spikes belong to their date and not to the trend."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanlens.operators import timeseries as ts


def smoothed(daily: DataFrame, presales: DataFrame) -> DataFrame:
    """``daily`` (series, day, units) with ``usual``: what a past pre-sale day would have sold.

    That is the mean of the days a week before and after, leaving out those that are missing or
    pre-sale days themselves; it is null on other days and where neither neighbour is left.
    """
    marked = daily.join(presales.withColumn("presale", F.lit(True)), ["series", "day"], "left")
    plain = F.when(F.col("presale").isNull(), F.col("units"))
    days = Window.partitionBy("series").orderBy(F.unix_date("day"))
    before, after = (F.sum(plain).over(days.rangeBetween(k, k)) for k in (-7, 7))
    near = F.filter(F.array(before, after), lambda units: units.isNotNull())
    mean = F.try_divide(F.aggregate(near, F.lit(0.0), lambda a, b: a + b), F.size(near))
    return marked.withColumn("near", mean).select(
        "series", "day", "units", F.when(F.col("presale"), F.col("near")).alias("usual"))


def forecast_with_presales(daily: DataFrame, presales: Mapping[str, Sequence[date]], start,
                           h: int = 10) -> DataFrame:
    """``forecast_summary`` that learns without past pre-sale days and expects the planned ones.

    ``presales`` lists days per series, past or to come.  ``lift`` says how many times their usual
    units the past ones sold, and raises the forecast of the planned ones.
    """
    days = [(series, day) for series, listed in presales.items() for day in sorted(set(listed))]
    table = daily.sparkSession.createDataFrame(days, "series string, day date")
    rows = smoothed(daily, table)
    replaced = F.col("usual").isNotNull()
    lifts = rows.groupBy("series").agg(F.coalesce(F.try_divide(
        F.sum(F.when(replaced, F.col("units"))), F.sum("usual")), F.lit(1.0)).alias("lift"))
    learned = rows.select("series", "day", F.coalesce("usual", "units").alias("units"))
    planned = table.withColumn("planned", F.lit(True))
    ahead = (ts.series_forecast(ts.arima_drift_fit(learned), h).join(lifts, "series")
             .join(planned, ["series", "day"], "left")
             .withColumn("forecast", F.col("forecast") * F.when(F.col("planned"), F.col("lift")).otherwise(1.0)))
    profile = ts.series_profile(daily, start).join(lifts, "series")
    profile = profile.withColumn("lift", F.when(F.col("status") == "ok", F.col("lift")))
    return ts.summary_from_forecast(profile, ahead, keep=("lift",))
