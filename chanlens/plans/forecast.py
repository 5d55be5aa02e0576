"""Forecast jobs over daily series: the exported ``daily_units`` table or series built
from the sales exports.  ``start`` opens the period whose total is projected;
``h`` is the forecast horizon in days."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlens.operators import methods, presales, shifts
from chanlens.operators import timeseries as ts
from chanlens.plans.sales import bookings_daily_units
from chanlens.profiles import as_date
from chanlens.session import job_folder
from chanlens.sources.series import read_daily_units, series_group, write_series
from chanlens.sources.sinks import write_table

DEFAULT_PERIOD_START = date(2023, 7, 1)
DEFAULT_HORIZON = 10
# Domestic flight sales jumped to a new level in early June 2023.
FLIGHT_TRAINING_START = date(2023, 6, 7)
# Train tickets for the next season go on sale on these days.
PRESALE_DAYS = {"train": (date(2023, 6, 19), date(2023, 9, 5))}


def daily_series_load(spark: SparkSession, data_dir: str, output_path: str | None = None
                      ) -> DataFrame:
    """One value per series and day, written partitioned by series group and read from there."""
    path = output_path or job_folder(spark, "daily-series", data_dir)
    loaded = _loaded(spark, data_dir)
    write_series(loaded, path)
    return (spark.read.schema("series string, day date, units double, series_group string").parquet(path)
            .select("series", "day", "units"))


def _loaded(spark, data_dir) -> DataFrame:
    return ts.load_daily_series(read_daily_units(spark, data_dir))


def series_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spacing, length and null checks per series before any model is fitted."""
    return ts.series_regularity(_loaded(spark, data_dir))


def series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete daily sequences, filled days marked."""
    return ts.gap_fill(_loaded(spark, data_dir))


def stl_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly seasonal, trend and remainder of every regular series."""
    return ts.stl_components(_loaded(spark, data_dir))


def ar_drift_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditional least-squares AR(1)-with-drift fit per regular series."""
    return ts.ar_drift_least_squares(ts.stl_components(_loaded(spark, data_dir)))


def arima_drift_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-likelihood ARIMA(1,1,0)-with-drift fit per regular series."""
    return ts.arima_drift_fit(_loaded(spark, data_dir)).select("series", "m", "phi", "mu",
                                                               "sigma2")


def series_forecast(spark: SparkSession, data_dir: str, h: int = DEFAULT_HORIZON) -> DataFrame:
    """h-day point forecast of every regular series."""
    return ts.series_forecast(ts.arima_drift_fit(_loaded(spark, data_dir)), h)


def period_to_date(spark: SparkSession, data_dir: str, start=DEFAULT_PERIOD_START) -> DataFrame:
    """Actual units per series from ``start`` to the end of the data."""
    return ts.series_profile(_loaded(spark, data_dir), as_date(start)).select(
        "series", "actual_to_date")


def forecast_summary(spark: SparkSession, data_dir: str, start=DEFAULT_PERIOD_START,
                     h: int = DEFAULT_HORIZON, output_path: str | None = None) -> DataFrame:
    """The forecast job: projected period total per series, written and read from there."""
    path = output_path or job_folder(spark, "forecast-summary", data_dir, start, h)
    summary = ts.forecast_summary(_loaded(spark, data_dir), as_date(start), h)
    write_table(summary, path)
    return spark.read.schema(summary.schema).parquet(path)


def with_cutoffs(loaded: DataFrame, cutoffs: dict | DataFrame | None = None) -> DataFrame:
    """Add each series' first training day as ``cutoff``, null where it keeps its whole history.

    ``cutoffs`` maps series to days, or is a table (series, cutoff) with one row per series;
    without it, the domestic flight series start after their jump of June 2023.
    """
    if cutoffs is None:
        return loaded.withColumn("cutoff", F.when(series_group() == "flight",
                                                  F.lit(FLIGHT_TRAINING_START)))
    if isinstance(cutoffs, dict):
        rows = [(series, as_date(first)) for series, first in cutoffs.items()]
        cutoffs = loaded.sparkSession.createDataFrame(rows, "series string, cutoff date")
    return loaded.join(cutoffs.select("series", "cutoff"), "series", "left")


def forecast_with_cutoffs(spark: SparkSession, data_dir: str, start=DEFAULT_PERIOD_START,
                          h: int = DEFAULT_HORIZON, cutoffs: dict | DataFrame | None = None,
                          output_path: str | None = None) -> DataFrame:
    """The forecast job from recent history only, for series whose level has shifted.

    ``cutoffs`` as in ``with_cutoffs``; ``series_level_shift`` finds such days.  The summary says
    what each series was trained on; it is written and read from there.
    """
    chosen = sorted(cutoffs.items()) if isinstance(cutoffs, dict) else cutoffs
    if isinstance(cutoffs, DataFrame):
        chosen = uuid.uuid4().hex  # a table has no name to find its result by
    path = output_path or job_folder(spark, "forecast-after-cutoffs", data_dir, start, h, chosen)
    summary = ts.forecast_after_cutoffs(with_cutoffs(_loaded(spark, data_dir), cutoffs),
                                        as_date(start), h)
    write_table(summary, path)
    return spark.read.schema(summary.schema).parquet(path)


def projection_range(spark: SparkSession, data_dir: str, start=DEFAULT_PERIOD_START,
                     h: int = DEFAULT_HORIZON) -> DataFrame:
    """A 95% range around each series' projected period total, from the model's own error."""
    return ts.projection_range(_loaded(spark, data_dir), as_date(start), h)


def forecast_range_backtest(spark: SparkSession, data_dir: str, h: int = DEFAULT_HORIZON) -> DataFrame:
    """How often the 95% range of ``projection_range`` would have held each series' true total."""
    return ts.range_backtest(_loaded(spark, data_dir), h)


def series_level_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day on which each series best splits into two levels, to choose its training start."""
    return shifts.level_shift(_loaded(spark, data_dir))


def series_spike_days(spark: SparkSession, data_dir: str, k: float = 5) -> DataFrame:
    """Days, such as pre-sales, that stand out from their series' trend and weekly pattern."""
    return shifts.spike_days(ts.stl_components(_loaded(spark, data_dir)), k)


def actual_vs_forecast(spark: SparkSession, data_dir: str, h: int = DEFAULT_HORIZON
                       ) -> DataFrame:
    """History and forecast of every series on one timeline."""
    loaded = _loaded(spark, data_dir)
    return ts.actual_vs_forecast(loaded, ts.series_forecast(ts.arima_drift_fit(loaded), h))


def forecast_backtest(spark: SparkSession, data_dir: str, holdout: int = 14) -> DataFrame:
    """Error of forecasting each series' last two weeks from the rest."""
    return ts.forecast_backtest(_loaded(spark, data_dir), holdout)


def vertical_forecast_rollup(spark: SparkSession, data_dir: str, start=DEFAULT_PERIOD_START,
                             h: int = DEFAULT_HORIZON) -> DataFrame:
    """Projected total per product line from its market series."""
    return ts.vertical_rollup(ts.forecast_summary(_loaded(spark, data_dir), as_date(start), h))


def forecast_many_series(spark: SparkSession, data_dir: str, start=DEFAULT_PERIOD_START,
                         h: int = DEFAULT_HORIZON, output_dir: str | None = None) -> DataFrame:
    """Fit every series once and write the summary and the timeline together.

    The fits are written once (cutting the lineage), then the ``summary`` and
    ``timeline`` tables are derived from them; a rerun with the same parameters
    replaces both.  ``output_dir`` defaults to a folder under the checkpoint root
    named after the data folder and the parameters.  Returns the summary.
    """
    loaded = _loaded(spark, data_dir)
    base = (output_dir or job_folder(spark, "forecasts", data_dir, start, h)).rstrip("/")
    write_table(ts.arima_drift_fit(loaded), f"{base}/fits")
    fits = spark.read.parquet(f"{base}/fits")
    forecast = ts.series_forecast(fits, h)
    prof = ts.series_profile(loaded, as_date(start))
    summary = ts.summary_from_forecast(prof, forecast)
    write_table(summary, f"{base}/summary")
    write_table(ts.actual_vs_forecast(loaded, forecast), f"{base}/timeline",
                partition_by=["kind"])
    return spark.read.parquet(f"{base}/summary")


def bookings_forecast(spark: SparkSession, data_dir: str, start=DEFAULT_PERIOD_START,
                      h: int = DEFAULT_HORIZON) -> DataFrame:
    """Forecast each product line's daily units built from the sales exports."""
    daily = bookings_daily_units(spark, data_dir).select(
        F.col("vertical").alias("series"), "day", "units")
    return ts.forecast_summary(daily, as_date(start), h)


def best_method_forecast(spark: SparkSession, data_dir: str, h: int = DEFAULT_HORIZON) -> DataFrame:
    """Each series' next days by the method that has erred least on its last four weeks."""
    return methods.best_method_forecast(_loaded(spark, data_dir), h)


def forecast_with_presales(spark: SparkSession, data_dir: str, start=DEFAULT_PERIOD_START,
                           h: int = DEFAULT_HORIZON, days: dict = PRESALE_DAYS) -> DataFrame:
    """``bookings_forecast`` with pre-sale days set apart: ``days`` lists them per product line.

    The daily units are written once and read from there, so the exports are read once.
    """
    path = job_folder(spark, "bookings-daily", data_dir, uuid.uuid4().hex)
    daily = bookings_daily_units(spark, data_dir).select(F.col("vertical").alias("series"), "day", "units")
    write_table(daily, path)
    return presales.forecast_with_presales(spark.read.schema(daily.schema).parquet(path), days,
                                           as_date(start), h)
