"""Daily series exported for forecasting: ``series`` (product line '/' market), day, units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlens.sources.sinks import clustered
from chanlens.sources.tables import read_table

SERIES_SCHEMA = {"series": T.StringType(), "day": T.DateType(), "units": T.DoubleType()}


def read_daily_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_units", SERIES_SCHEMA).select(
        "series", "day", "units")


def series_group(col="series") -> F.Column:
    """Text before the first '/' of a series name (its product line)."""
    return F.substring_index(F.col(col) if isinstance(col, str) else col, "/", 1)


def write_series(loaded: DataFrame, path: str) -> None:
    """Write loaded series partitioned by series group, sorted by series and day per task."""
    grouped = clustered(loaded.withColumn("series_group", series_group()), ["series_group"])
    (grouped.sortWithinPartitions("series_group", "series", "day")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("series_group").parquet(path))
