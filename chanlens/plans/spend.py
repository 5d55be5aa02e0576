"""Spend-side jobs: typing the ledger, its rejects and copies, spend per channel, map checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlens.operators import spend as ops
from chanlens.profiles import DEFAULT_END, DEFAULT_START, PRODUCT_VERTICAL, as_date
from chanlens.session import job_folder
from chanlens.sources.ledger import ledger_duplicates, ledger_rejects, read_ledger, typed_ledger
from chanlens.sources.lookups import read_channel_map, read_sales_plan
from chanlens.sources.sinks import write_table
from chanlens.sources.tables import read_table


def spend_ledger_load(spark: SparkSession, data_dir: str, rejects_path: str | None = None
                      ) -> DataFrame:
    """The typed ledger (day, action, product, cost); rejects written to ``rejects_path``."""
    ledger = read_ledger(spark, data_dir)
    write_table(ledger_rejects(ledger), rejects_path or job_folder(spark, "ledger-rejects", data_dir))
    return typed_ledger(ledger)


def spend_ledger_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows whose date or cost cannot be read, with the reason."""
    return ledger_rejects(read_ledger(spark, data_dir))


def spend_ledger_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows entered more than once (all eight columns equal)."""
    return ledger_duplicates(read_table(spark, data_dir, "spend_ledger"))


def channel_map_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions listed more than once in the channel map."""
    return ops.channel_map_check(read_channel_map(spark, data_dir))


def _typed(spark, data_dir):
    return typed_ledger(read_ledger(spark, data_dir))


def spend_by_channel(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END
                     ) -> DataFrame:
    """Windowed spend per product and channel type."""
    return ops.spend_by_channel(_typed(spark, data_dir), read_channel_map(spark, data_dir),
                                as_date(start), as_date(end))


def daily_spend_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily spend per product and channel type over the whole ledger."""
    return ops.daily_spend_by_channel(_typed(spark, data_dir), read_channel_map(spark, data_dir))


def unmapped_spend(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END
                   ) -> DataFrame:
    """Windowed spend the report loses because its action has no channel-map row."""
    return ops.unmapped_spend(_typed(spark, data_dir), read_channel_map(spark, data_dir),
                              as_date(start), as_date(end))


def budget_pacing(spark: SparkSession, data_dir: str, month=date(2023, 7, 1),
                  as_of=date(2023, 7, 20)) -> DataFrame:
    """Month-to-date spend against the monthly plan budget per line and channel."""
    month, as_of = as_date(month), as_date(as_of)
    spend = ops.spend_by_channel(_typed(spark, data_dir), read_channel_map(spark, data_dir),
                                 month.replace(day=1), as_of)
    names = list(PRODUCT_VERTICAL.items())
    products = spark.createDataFrame(names, "product string, vertical string")
    spent = (spend.join(products, "product", "inner")
             .groupBy("vertical", "channel").agg(F.sum("cost").alias("spent")))
    plan = (read_sales_plan(spark, data_dir).where(F.col("month") == F.lit(month.replace(day=1)))
            .groupBy("vertical", "channel").agg(F.sum("budget").alias("plan_budget")))
    joined = plan.join(spent, ["vertical", "channel"], "full")
    return joined.select(
        "vertical", "channel", "plan_budget",
        F.coalesce(F.col("spent"), F.lit(0)).cast("double").alias("spent"),
        F.when(F.col("plan_budget") != 0,
               F.try_divide(F.coalesce(F.col("spent"), F.lit(0)).cast("double"),
                            F.col("plan_budget"))).alias("pace"))
