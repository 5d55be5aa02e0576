"""Daily series: loading, regularity checks, gap filling, STL, AR(1)-drift fits, forecasts.

The series key is a column, so every operator runs over any number of series at
once.  Per-series model fits run as grouped Pandas UDFs (``applyInPandas``):
Spark hash-partitions the rows by series and each call sees one daily series,
whose size is bounded by the number of days it spans.  Everything else is
built-in aggregates and window functions.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlens.operators import arima, stl
from chanlens.operators.arima import fit_ar1_drift
from chanlens.operators.stl import DEFAULT_STL, StlSettings, stl_decompose

# The per-series kernels and the NumPy code they call travel to the Python
# workers by value, so executors need no installed copy of this package.
for _module in (stl, arima, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)

MIN_DAYS = 14
PHI_CLAMP = 0.999

COMPONENT_SCHEMA = T.StructType([
    T.StructField("series", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("units", T.DoubleType()),
    T.StructField("seasonal", T.DoubleType()),
    T.StructField("trend", T.DoubleType()),
    T.StructField("remainder", T.DoubleType()),
])

FIT_SCHEMA = T.StructType([
    T.StructField("series", T.StringType()),
    T.StructField("m", T.LongType()),
    T.StructField("phi", T.DoubleType()),
    T.StructField("mu", T.DoubleType()),
    T.StructField("sigma2", T.DoubleType()),
    T.StructField("last_day", T.DateType()),
    T.StructField("z_last", T.DoubleType()),
    T.StructField("d_last", T.DoubleType()),
    T.StructField("season_tail", T.ArrayType(T.DoubleType())),
])


def load_daily_series(raw: DataFrame, key: str = "series", day: str = "day",
                      value: str = "units") -> DataFrame:
    """One value per (series, day): repeated rows are added; all-null days stay null."""
    return (raw.groupBy(F.col(key).alias("series"), F.col(day).alias("day"))
            .agg(F.sum(F.col(value).cast("double")).alias("units")))


def _status(days, missing, nulls) -> F.Column:
    return (F.when(missing > 0, "gaps").when(nulls > 0, "nulls")
            .when(days < MIN_DAYS, "short").otherwise("ok"))


def series_profile(loaded: DataFrame, start=None, kept: Column | None = None) -> DataFrame:
    """Per series: span, days present, missing and null days, status, and units since start.

    With ``kept`` only the rows that it holds for count; a series without any has no days and
    is short.
    """
    kept = F.lit(True) if kept is None else kept
    aggs = [F.min(F.when(kept, F.col("day"))).alias("first_day"),
            F.max(F.when(kept, F.col("day"))).alias("last_day"),
            F.count_if(kept).alias("days"),
            F.count_if(kept & F.col("units").isNull()).alias("null_days")]
    if start is not None:
        aggs.append(F.coalesce(F.sum(F.when(kept & (F.col("day") >= F.lit(start)), F.col("units"))),
                               F.lit(0.0)).alias("actual_to_date"))
    prof = loaded.groupBy("series").agg(*aggs)
    missing = F.coalesce(F.datediff("last_day", "first_day") + 1 - F.col("days"), F.lit(0))
    return (prof.withColumn("missing_days", missing.cast("long"))
            .withColumn("status", _status(F.col("days"), F.col("missing_days"),
                                          F.col("null_days"))))


def series_regularity(loaded: DataFrame) -> DataFrame:
    return series_profile(loaded).select("series", "first_day", "last_day", "days",
                                         "missing_days", "null_days", "status")


def regular_series(loaded: DataFrame) -> DataFrame:
    """Rows of series that pass the regularity check (status 'ok'), via a window on series."""
    w = Window.partitionBy("series")
    days = F.count(F.lit(1)).over(w)
    missing = F.datediff(F.max("day").over(w), F.min("day").over(w)) + 1 - days
    nulls = F.count_if(F.col("units").isNull()).over(w)
    return (loaded.withColumn("_status", _status(days, missing, nulls))
            .where(F.col("_status") == "ok").drop("_status"))


def gap_fill(loaded: DataFrame) -> DataFrame:
    """Every day from each series' first to last day; missing or null days get 0, filled."""
    spans = loaded.groupBy("series").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = spans.select("series", F.explode(F.sequence("lo", "hi")).alias("day"))
    joined = calendar.join(loaded, ["series", "day"], "left")
    return joined.select("series", "day", F.coalesce("units", F.lit(0.0)).alias("units"),
                         F.col("units").isNull().alias("filled"))


def _sorted(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.sort_values("day", kind="mergesort").reset_index(drop=True)


def _components_kernel(settings: StlSettings):
    cache: dict = {}

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _sorted(pdf)
        y = pdf["units"].to_numpy(dtype=float)
        seasonal, trend, remainder = stl_decompose(y, settings, cache)
        return pd.DataFrame({"series": pdf["series"], "day": pdf["day"], "units": y,
                             "seasonal": seasonal, "trend": trend, "remainder": remainder})
    return run


def stl_components(loaded: DataFrame, settings: StlSettings = DEFAULT_STL) -> DataFrame:
    """Seasonal, trend and remainder of every regular series (others give no rows)."""
    return (regular_series(loaded).groupBy("series")
            .applyInPandas(_components_kernel(settings), COMPONENT_SCHEMA))


def _fit_kernel(settings: StlSettings):
    cache: dict = {}

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _sorted(pdf)
        y = pdf["units"].to_numpy(dtype=float)
        seasonal, _, _ = stl_decompose(y, settings, cache)
        z = y - seasonal
        d = np.diff(z)
        phi, mu, sigma2 = fit_ar1_drift(d)
        tail = seasonal[-settings.period:]
        return pd.DataFrame({
            "series": [pdf["series"].iloc[0]], "m": [len(d)], "phi": [phi], "mu": [mu],
            "sigma2": [sigma2], "last_day": [pdf["day"].iloc[-1]], "z_last": [z[-1]],
            "d_last": [d[-1]], "season_tail": [tail.tolist()]})
    return run


def arima_drift_fit(loaded: DataFrame, settings: StlSettings = DEFAULT_STL) -> DataFrame:
    """ARIMA(1,1,0) with drift on each regular series after STL seasonal adjustment.

    One row per series: m differences, phi, mu (drift per day), sigma2 = S/m,
    plus what the forecast needs (last day, last adjusted value and difference,
    last seasonal cycle).
    """
    return regular_series(loaded).groupBy("series").applyInPandas(_fit_kernel(settings),
                                                                  FIT_SCHEMA)


def ar_drift_least_squares(components: DataFrame) -> DataFrame:
    """AR(1) with drift on daily differences by conditional least squares (plain aggregates).

    phi is the slope of d_t on d_(t-1), clamped to [-0.999, 0.999]; mu = a / (1 - phi)
    with a the least-squares intercept; constant differences give phi 0 and mu = mean(d).
    sigma2 is the mean squared residual over the pairs.
    """
    order = Window.partitionBy("series").orderBy("day")
    z = F.col("units") - F.col("seasonal")
    diffs = (components.select("series", "day", z.alias("z"))
             .withColumn("d", F.col("z") - F.lag("z").over(order))
             .withColumn("d_prev", F.lag("d").over(order))
             .where(F.col("d").isNotNull()))
    whole = Window.partitionBy("series")
    slope = F.regr_slope("d", "d_prev").over(whole)
    intercept = F.regr_intercept("d", "d_prev").over(whole)
    constant = (F.max("d").over(whole) == F.min("d").over(whole)) | slope.isNull()
    phi = F.when(constant, F.lit(0.0)).otherwise(F.greatest(F.lit(-PHI_CLAMP),
                                                            F.least(F.lit(PHI_CLAMP), slope)))
    mu = F.when(constant, F.avg("d").over(whole)).otherwise(intercept / (1 - phi))
    fitted = diffs.withColumn("phi", phi).withColumn("mu", mu)
    resid = F.col("d") - F.col("mu") - F.col("phi") * (F.col("d_prev") - F.col("mu"))
    return (fitted.groupBy("series")
            .agg(F.count(F.lit(1)).alias("m"), F.first("phi").alias("phi"),
                 F.first("mu").alias("mu"),
                 F.avg(F.when(F.col("d_prev").isNotNull(), resid * resid)).alias("sigma2")))


def series_forecast(fits: DataFrame, h: int | Column = 10, keep: tuple[str, ...] = ()) -> DataFrame:
    """h-step forecasts from the fits: drift path + AR term + last weekly cycle.

    ``h`` may be a column of the fits, to forecast each series up to a day of its own.

    Columns of the fits named in ``keep`` follow the series.
    """
    k = F.col("step")
    ar = F.when(F.col("phi") == 0, F.lit(0.0)).otherwise(
        (F.col("d_last") - F.col("mu")) * F.col("phi") * (1 - F.pow(F.col("phi"), k))
        / (1 - F.col("phi")))
    season = F.element_at("season_tail", ((k - 1) % F.size("season_tail")) + 1)
    last = h if isinstance(h, Column) else F.lit(h)
    steps = fits.where(last > 0).select("*", F.explode(F.sequence(F.lit(1), last)).alias("step"))
    return steps.select(
        "series", *keep, F.col("step").cast("int").alias("step"),
        F.date_add("last_day", F.col("step")).alias("day"),
        (F.col("z_last") + k * F.col("mu") + ar + season).alias("forecast"))


def _truncate(c) -> F.Column:
    return c.cast("long").cast("double")


def forecast_summary(loaded: DataFrame, start, h: int = 10,
                     truncated_groups: tuple[str, ...] = ("flight",),
                     settings: StlSettings = DEFAULT_STL) -> DataFrame:
    """One projected period total per series: actuals since ``start`` plus the h-day forecast.

    Series whose group (text before '/') is in ``truncated_groups`` add both terms
    truncated toward zero.  A series that is not regular keeps its status and gets
    no forecast; it never fails the job.
    """
    forecast = series_forecast(arima_drift_fit(loaded, settings), h)
    return summary_from_forecast(series_profile(loaded, start), forecast, truncated_groups)


def _projected(truncated_groups: tuple[str, ...]) -> Column:
    """Actuals plus forecast, each truncated first for series of ``truncated_groups``."""
    truncated = F.substring_index(F.col("series"), "/", 1).isin(list(truncated_groups))
    return F.when(truncated, _truncate(F.col("actual_to_date")) + _truncate(F.col("forecast_sum"))
                  ).otherwise(F.col("actual_to_date") + F.col("forecast_sum"))


def summary_from_forecast(profile: DataFrame, forecast: DataFrame,
                          truncated_groups: tuple[str, ...] = ("flight",),
                          keep: tuple[str, ...] = ()) -> DataFrame:
    """Summary rows from a series profile (with actual_to_date) and forecast rows.

    Columns of the profile named in ``keep`` follow the series.
    """
    prof = profile.select("series", *keep, "actual_to_date", "status")
    sums = forecast.groupBy("series").agg(F.sum("forecast").alias("forecast_sum"))
    joined = prof.join(sums, "series", "left")
    ok = F.col("status") == "ok"
    return joined.select(
        "series", *keep, "actual_to_date",
        F.when(ok, F.col("forecast_sum")).alias("forecast_sum"),
        F.when(ok, _projected(truncated_groups)).alias("projected"), "status")


def forecast_after_cutoffs(loaded: DataFrame, start, h: int = 10,
                           truncated_groups: tuple[str, ...] = ("flight",),
                           settings: StlSettings = DEFAULT_STL) -> DataFrame:
    """``forecast_summary`` from each series' ``cutoff`` day on (a null one keeps all its days).

    Earlier days count nowhere, not even in the actuals.  ``train_from`` and ``train_days`` say
    what was left; a series left empty is short and gets no forecast.
    """
    kept = F.col("cutoff").isNull() | (F.col("day") >= F.col("cutoff"))
    profile = (series_profile(loaded, start, kept)
               .withColumnsRenamed({"first_day": "train_from", "days": "train_days"}))
    recent = loaded.where(kept).select("series", "day", "units")
    forecast = series_forecast(arima_drift_fit(recent, settings), h)
    return summary_from_forecast(profile, forecast, truncated_groups,
                                 keep=("train_from", "train_days"))


def error_of_sum(phi: Column, sigma2: Column, h: int) -> Column:
    """Standard deviation of the summed errors of forecasts 1 to ``h``, from future shocks alone.

    A shock moves the difference of its own day by itself and later ones by powers of phi, so
    i days on it has moved the level by 1 + phi + ... + phi^i.  Added up over the days that are
    left, that is its weight in the total.
    """
    start = F.struct(F.lit(0.0).alias("level"), F.lit(0.0).alias("weight"),
                     F.lit(0.0).alias("squares"))

    def one_day_more(state: Column, _: Column) -> Column:
        level = 1 + phi * state["level"]
        weight = state["weight"] + level
        return F.struct(level.alias("level"), weight.alias("weight"),
                        (state["squares"] + weight * weight).alias("squares"))

    squares = F.aggregate(F.sequence(F.lit(1), F.lit(h)), start, one_day_more, lambda s: s["squares"])
    return F.sqrt(sigma2 * squares)


def projection_range(loaded: DataFrame, start, h: int = 10, deviations: float = 1.96,
                     truncated_groups: tuple[str, ...] = ("flight",),
                     settings: StlSettings = DEFAULT_STL) -> DataFrame:
    """The projected total of every regular series with a range of ``deviations`` around it."""
    fits = (arima_drift_fit(loaded, settings)
            .withColumn("sd", error_of_sum(F.col("phi"), F.col("sigma2"), h)))
    sums = (series_forecast(fits, h, keep=("sd",)).groupBy("series")
            .agg(F.sum("forecast").alias("forecast_sum"), F.max("sd").alias("sd")))
    ahead = (series_profile(loaded, start).select("series", "actual_to_date").join(sums, "series")
             .withColumn("projected", _projected(truncated_groups)))
    margin = deviations * F.col("sd")
    return ahead.select("series", "projected", "sd", (F.col("projected") - margin).alias("low"),
                        (F.col("projected") + margin).alias("high"))


def actual_vs_forecast(loaded: DataFrame, forecast: DataFrame) -> DataFrame:
    """History and forecast of every series on one timeline, with a ``kind`` column."""
    actual = loaded.select("series", "day", "units", F.lit("actual").alias("kind"))
    ahead = forecast.select("series", "day", F.col("forecast").alias("units"),
                            F.lit("forecast").alias("kind"))
    return actual.unionByName(ahead)


def forecast_backtest(loaded: DataFrame, holdout: int = 14, min_days: int = 42,
                      settings: StlSettings = DEFAULT_STL) -> DataFrame:
    """Hold out each regular series' last ``holdout`` days, forecast them, report the error."""
    prof = series_profile(loaded).where((F.col("status") == "ok")
                                        & (F.col("days") >= min_days))
    rows = loaded.join(prof.select("series", "last_day"), "series", "inner")
    cut = F.date_sub(F.col("last_day"), holdout)
    train = rows.where(F.col("day") <= cut).select("series", "day", "units")
    held = rows.where(F.col("day") > cut).select("series", "day",
                                                 F.col("units").alias("actual"))
    forecast = series_forecast(arima_drift_fit(train, settings), holdout)
    err = forecast.join(held, ["series", "day"], "inner").withColumn(
        "error", F.col("forecast") - F.col("actual"))
    return err.groupBy("series").agg(
        F.avg(F.abs("error")).alias("mae"),
        F.avg(F.when(F.col("actual") > 0, F.abs("error") / F.col("actual"))).alias("mape"),
        F.avg("error").alias("bias"))


def vertical_rollup(summary: DataFrame) -> DataFrame:
    """Market-level projections rolled up to one projected total per product line."""
    ok = F.col("status") == "ok"
    return (summary.groupBy(F.substring_index("series", "/", 1).alias("vertical"))
            .agg(F.count(F.lit(1)).alias("series"), F.count_if(ok).alias("fitted"),
                 F.sum("actual_to_date").alias("actual_to_date"),
                 F.sum(F.when(ok, F.col("projected"))).alias("projected")))


def range_backtest(loaded: DataFrame, h: int = 10, periods: int = 4, min_days: int = 28,
                   deviations: float = 1.96, settings: StlSettings = DEFAULT_STL) -> DataFrame:
    """How often the range around a forecast total held the true one, per regular series.

    Each series is forecast for its last ``periods`` stretches of ``h`` days, each time from the
    days before, of which there must be ``min_days``.  ``held`` counts the totals within
    ``deviations`` of their forecast; ``mean_miss`` is the mean of actual less forecast totals.
    Series too short for a single stretch give no row.
    """
    trial = F.explode(F.sequence(F.lit(1), F.lit(periods)))
    trials = (series_profile(loaded).where(F.col("status") == "ok")
              .select("series", "days", "last_day", trial.alias("trial"))
              .where(F.col("days") - F.col("trial") * h >= min_days)
              .select("series", F.date_sub("last_day", F.col("trial") * h).alias("cut")))
    # Every stretch is fitted as a series of its own, named after its last known day.
    rows = (loaded.join(trials, "series")
            .select(F.concat_ws(" ", "cut", "series").alias("series"), "cut", "day", "units"))
    fits = (arima_drift_fit(rows.where("day <= cut").select("series", "day", "units"), settings)
            .withColumn("sd", error_of_sum(F.col("phi"), F.col("sigma2"), h)))
    totals = (series_forecast(fits, h, keep=("sd",)).groupBy("series")
              .agg(F.sum("forecast").alias("forecast"), F.max("sd").alias("sd")))
    actual = (rows.where((F.col("day") > F.col("cut")) & (F.col("day") <= F.date_add("cut", h)))
              .groupBy("series").agg(F.sum("units").alias("actual")))
    miss = F.col("actual") - F.col("forecast")
    return (totals.join(actual, "series")
            .groupBy(F.expr("substring(series, 12)").alias("series"))
            .agg(F.count(F.lit(1)).alias("periods"),
                 F.count_if(F.abs(miss) <= deviations * F.col("sd")).alias("held"),
                 F.avg(miss).alias("mean_miss"), F.avg("sd").alias("mean_sd"))
            .withColumn("share_held", F.col("held") / F.col("periods")))
