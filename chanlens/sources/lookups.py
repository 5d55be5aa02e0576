"""Small fixed lookups: channel map, train voucher dictionary, ad-panel orders, plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlens.sources.tables import read_table

S = T.StringType()

CHANNEL_MAP_SCHEMA = {"action_in_channels": S, "channel_type": S}
VOUCHER_SCHEMA = {"seq": T.LongType(), "discountcode": S, "discountcategory": S}
PANEL_SCHEMA = {"vertical": S, "day": T.DateType(), "conversions": T.LongType()}
PLAN_SCHEMA = {"vertical": S, "channel": S, "month": T.DateType(), "budget": T.DoubleType(),
               "orders": T.LongType(), "units": T.DoubleType()}


def read_channel_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend action -> channel type, as ``action, channel``; a repeated action stays repeated."""
    m = read_table(spark, data_dir, "channel_map", CHANNEL_MAP_SCHEMA)
    return m.select(F.col("action_in_channels").alias("action"),
                    F.col("channel_type").alias("channel"))


def read_voucher_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train voucher dictionary in sheet order: ``seq, code, category``."""
    v = read_table(spark, data_dir, "voucher_codes", VOUCHER_SCHEMA)
    return v.select("seq", F.col("discountcode").alias("code"),
                    F.col("discountcategory").alias("category"))


def read_panel_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad-panel paid-search conversions per product line and day."""
    return read_table(spark, data_dir, "panel_orders", PANEL_SCHEMA).select(
        "vertical", "day", "conversions")


def read_sales_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_plan", PLAN_SCHEMA).select(
        "vertical", "channel", "month", "budget", "orders", "units")
