"""Planning jobs: split projected totals across channels and line up plan, actuals, forecast."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlens.operators import timeseries as ts
from chanlens.plans.actuals import channel_report, report_rows
from chanlens.plans.forecast import DEFAULT_HORIZON, DEFAULT_PERIOD_START
from chanlens.profiles import DEFAULT_END, DEFAULT_START, PROFILES, as_date, month_periods
from chanlens.sources.lookups import read_sales_plan
from chanlens.sources.series import read_daily_units, series_group

# Shares that planners set by hand, as (report line, channel).
MANUAL_WEIGHTS = {("hotel", "adwords"): 0.25, ("flight", "campaign"): 0.3,
                  ("train", "crm"): 0.1, ("train", "loyalty"): 0.05}


def _report_names(spark: SparkSession) -> DataFrame:
    """Conformed line key -> the line's name in the report (int_hotel -> Inthotel)."""
    names = [(p.name, p.label) for p in PROFILES.values()]
    return spark.createDataFrame(names, "key string, vertical string")


def rows_with_units(report: DataFrame) -> DataFrame:
    """The channels of a report that can take a share: no totals, no brand, some units."""
    return report.where((F.col("channel") != "total") & F.col("units").isNotNull()
                        & (F.col("units") != 0) & (F.col("vertical") != "brand"))


def allocate(projections: DataFrame, report: DataFrame) -> DataFrame:
    """Split each line's projected total across its channels by their share of units.

    ``projections`` holds (vertical, projected); ``report`` the channel report rows.
    Total rows and rows with null or zero units take no share; weights add up to 1.
    """
    weight = F.col("units") / F.sum("units").over(Window.partitionBy("vertical"))
    weighted = rows_with_units(report).select("vertical", "channel", weight.alias("weight"))
    return (weighted.join(projections, "vertical", "left")
            .select("vertical", "channel", "weight",
                    (F.col("projected") * F.col("weight")).alias("allocated")))


def checked_weights(weights: dict[tuple[str, str], float]) -> list[tuple[str, str, float]]:
    """Manual weights as rows; raises where one is no fraction or a line's exceed the whole."""
    totals: dict[str, float] = {}
    for (line, channel), weight in weights.items():
        if not 0 <= weight <= 1:
            raise ValueError(f"the weight of {line} {channel} is {weight}, not between 0 and 1")
        totals[line] = totals.get(line, 0.0) + weight
    too_much = {line: total for line, total in totals.items() if total > 1 + 1e-9}
    if too_much:
        raise ValueError(f"manual weights add up to more than 1: {too_much}")
    return [(line, channel, float(weight)) for (line, channel), weight in weights.items()]


def allocate_by_judgement(projections: DataFrame, report: DataFrame,
                          weights: dict[tuple[str, str], float]) -> DataFrame:
    """``allocate`` with some channels' shares fixed by people who know better.

    ``weights`` maps (vertical, channel) to a fraction, which that channel gets exactly, with or
    without units.  The line's other channels share the rest by their units; where there are
    none, the fixed shares are scaled to add up to 1 (and are null if all are 0).
    """
    given = report.sparkSession.createDataFrame(
        checked_weights(weights), "vertical string, channel string, given double")
    channels = (rows_with_units(report).select("vertical", "channel", "units")
                .join(given, ["vertical", "channel"], "full"))
    line = Window.partitionBy("vertical")
    manual = F.col("given").isNotNull()
    fixed = F.coalesce(F.sum("given").over(line), F.lit(0.0))
    shared_units = F.sum(F.when(~manual, F.col("units"))).over(line)
    rest = F.greatest(1 - fixed, F.lit(0.0))
    weight = (F.when(~manual, rest * F.col("units") / shared_units)
              .when(shared_units.isNull(), F.try_divide(F.col("given"), fixed))
              .otherwise(F.col("given")))
    weighted = channels.select("vertical", "channel", weight.alias("weight"), manual.alias("manual"))
    return (weighted.join(projections, "vertical", "left")
            .select("vertical", "channel", "weight", "manual",
                    (F.col("projected") * F.col("weight")).alias("allocated")))


def line_projections(spark: SparkSession, summary: DataFrame) -> DataFrame:
    """Projected totals summed per product line (series group), in report names."""
    per_group = (summary.groupBy(series_group().alias("key"))
                 .agg(F.sum("projected").alias("projected")))
    return per_group.join(_report_names(spark), "key", "inner").select("vertical", "projected")


def _projections_and_report(spark, data_dir, start, end, forecast_start, h):
    summary = ts.forecast_summary(ts.load_daily_series(read_daily_units(spark, data_dir)),
                                  as_date(forecast_start), h)
    return line_projections(spark, summary), report_rows(spark, data_dir, start, end)


def allocate_forecast(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                      forecast_start=DEFAULT_PERIOD_START, h: int = DEFAULT_HORIZON
                      ) -> DataFrame:
    """Each line's projected period total split across its report channels by units."""
    return allocate(*_projections_and_report(spark, data_dir, start, end, forecast_start, h))


def allocate_forecast_by_judgement(
        spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
        forecast_start=DEFAULT_PERIOD_START, h: int = DEFAULT_HORIZON,
        weights: dict[tuple[str, str], float] = MANUAL_WEIGHTS) -> DataFrame:
    """Each line's projected total split by people's estimates where given, else by units."""
    return allocate_by_judgement(
        *_projections_and_report(spark, data_dir, start, end, forecast_start, h), weights)


def plan_actual_forecast(spark: SparkSession, data_dir: str, month=date(2023, 7, 1),
                         h: int = DEFAULT_HORIZON) -> DataFrame:
    """Plan, actuals and allocated forecast per line and channel for one month."""
    first = as_date(month).replace(day=1)
    last = (first.replace(day=28) + timedelta(days=4)).replace(day=1) - timedelta(days=1)
    names = _report_names(spark)
    plan = (read_sales_plan(spark, data_dir).where(F.col("month") == F.lit(first))
            .join(names.withColumnRenamed("vertical", "label"),
                  F.col("vertical") == F.col("key"), "left")
            .select(F.coalesce("label", "vertical").alias("vertical"), "channel",
                    F.col("budget").alias("plan_budget"), F.col("orders").alias("plan_orders"),
                    F.col("units").alias("plan_units")))
    report = report_rows(spark, data_dir, first, last)
    actual = report.where(F.col("channel") != "total").select(
        "vertical", "channel", F.col("budget").alias("actual_budget"),
        F.col("orders").alias("actual_orders"), F.col("units").alias("actual_units"))
    summary = ts.forecast_summary(ts.load_daily_series(read_daily_units(spark, data_dir)),
                                  first, h)
    forecast = allocate(line_projections(spark, summary), report).select(
        "vertical", "channel", F.col("allocated").alias("forecast_units"))
    joined = (plan.join(actual, ["vertical", "channel"], "full")
              .join(forecast, ["vertical", "channel"], "full"))
    return joined.select("vertical", "channel", "plan_budget", "plan_orders", "plan_units",
                         "actual_budget", "actual_orders", "actual_units", "forecast_units")


def series_growth(loaded: DataFrame, month: date, before: date, end: date) -> DataFrame:
    """Units per series group in ``month``, up to ``end``, over those in the month ``before``.

    Days that have not come yet are forecast.  Regular series that reach back to the start of the
    month before count; growth is at least 0, and 1 where that month sold nothing.
    """
    counted = ts.series_profile(loaded).where((F.col("status") == "ok") & (F.col("first_day") <= F.lit(before)))
    missing = F.datediff(F.lit(end), F.col("last_day"))
    ahead = ts.series_forecast(ts.arima_drift_fit(loaded), missing).select(
        "series", "day", F.col("forecast").alias("units"))
    rows = loaded.select("series", "day", "units").union(ahead).where(F.col("day").between(before, end))
    now = F.col("day") >= F.lit(month)
    units = (rows.join(counted.select("series"), "series", "left_semi").groupBy(series_group().alias("key"))
             .agg(F.sum(F.when(now, F.col("units"))).alias("now"), F.sum(F.when(~now, F.col("units"))).alias("past")))
    ratio = F.when(F.col("past") > 0, F.greatest(F.lit(0.0), F.try_divide("now", "past")))
    return units.select("key", F.coalesce(ratio, F.lit(1.0)).alias("growth"))


def draft_month_plan(spark: SparkSession, data_dir: str, month=date(2023, 8, 1)) -> DataFrame:
    """Next month's budget, orders and units per line and channel: the last month's times growth.

    Lines that the report takes from the whole export are cut to the last month's days.  Rows
    without units, such as spend on display, keep their values.
    """
    month = as_date(month).replace(day=1)
    last = month_periods(month - timedelta(days=1), month - timedelta(days=1))
    in_month = F.col("day").between(last[0].start, last[0].end)
    whole_exports = {p.name: in_month for p in PROFILES.values() if p.window_mode is None}
    base = channel_report(spark, data_dir, last, extra_filters=whole_exports).where("channel <> 'total'")
    growth = series_growth(ts.load_daily_series(read_daily_units(spark, data_dir)), month, last[0].start,
                           month_periods(month, month)[0].end)
    lines = _report_names(spark).join(growth, "key", "left")
    factor = F.when(F.col("units") > 0, F.coalesce("growth", F.lit(1.0))).otherwise(1.0)
    return base.join(lines, "vertical", "left").select(
        F.coalesce("key", "vertical").alias("vertical"), "channel", F.lit(month).alias("month"),
        *[(F.col(c) * factor).alias(c) for c in ("budget", "orders", "units")])
