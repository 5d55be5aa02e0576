"""Merge repeated, overlapping export drops, so that each order holds only its latest rows.

A drop is a folder laid out like a data folder (the six exports).  Its conformed rows are
written once, into a folder of their own, and then entered in a log of drops; nothing that an
earlier drop wrote is changed.  The merged table is a view over all drops in the log: of each
order (by vertical and order id) it shows the rows of the last drop that holds the order, on
whatever days they fall.  Rows without an order id cannot be matched, so of those each
(vertical, day) shows the last drop that covers it.

A drop that was stopped before its log entry is written again when it is merged again, and a
drop already in the log is left alone, so a run stopped at any point can simply be repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlens.operators.joins import join_keys
from chanlens.sources.exports import CONFORMED_COLUMNS, read_exports, sales_rejects
from chanlens.sources.sinks import write_table
from chanlens.sources.tables import read_written

LOG_SCHEMA = "drop long, drop_id string"


def merged_drops(spark: SparkSession, target_path: str) -> dict[str, int]:
    """The drops merged so far, oldest first: id and number."""
    log = read_written(spark, f"{target_path.rstrip('/')}/log", LOG_SCHEMA).collect()
    return {row["drop_id"]: row["drop"] for row in sorted(log)}


def merge_drop(spark: SparkSession, drop: DataFrame, drop_id: str, target_path: str) -> bool:
    """Merge one conformed drop as the latest; False if ``drop_id`` was merged before.

    Rows without an order id or a readable day are also listed with the reason under
    ``rejects`` in the target folder.
    """
    base, merged = target_path.rstrip("/"), merged_drops(spark, target_path)
    if drop_id in merged:
        return False
    number = max(merged.values(), default=0) + 1
    write_table(drop.select(*CONFORMED_COLUMNS), f"{base}/rows/drop={number}")
    write_table(sales_rejects(drop), f"{base}/rejects/drop={number}")
    spark.createDataFrame([(number, drop_id)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{base}/log")
    return True


def merged_sales(spark: SparkSession, target_path: str) -> DataFrame:
    """The latest rows of every order over all merged drops; rows without a day are left out."""
    base = target_path.rstrip("/")
    folders = [f"{base}/rows/drop={number}" for number in merged_drops(spark, base).values()]
    rows = spark.read.option("basePath", f"{base}/rows").parquet(*folders)
    keyed, unkeyed = (rows.where(F.col("order_id").isNotNull()),
                      rows.where(F.col("order_id").isNull()))

    def latest(of: DataFrame, among: DataFrame, keys: list[str]) -> DataFrame:
        last = among.groupBy(*keys).agg(F.max("drop").alias("last"))
        return join_keys(of, last, keys, "inner").where(F.col("drop") == F.col("last"))

    current = latest(keyed, keyed, ["vertical", "order_id"]).select(*CONFORMED_COLUMNS).union(
        latest(unkeyed, rows, ["vertical", "day"]).select(*CONFORMED_COLUMNS))
    return current.where(F.col("day").isNotNull())


def incremental_sales_merge(spark: SparkSession, drop_dirs: Sequence[str], target_path: str
                            ) -> DataFrame:
    """Merge drops in order (oldest first) and return the merged table.

    A drop is known by its whole path, so a later export needs a folder of its own.
    """
    for folder in drop_dirs:
        merge_drop(spark, read_exports(spark, folder), folder.rstrip("/"), target_path)
    return merged_sales(spark, target_path)
