"""Whether spend is followed by orders, for channels that the report credits with none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlens.operators import response
from chanlens.operators.attribution import attributed_sales
from chanlens.plans.spend import daily_spend_by_channel
from chanlens.profiles import BRAND_LABEL, BRAND_SPEND_CHANNELS, PRODUCT_VERTICAL, SPEND_CHANNELS


def line_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per product line and day, without a gap."""
    return response.daily_orders(attributed_sales(spark, data_dir, None))


def line_spend(spark: SparkSession, data_dir: str, channels: tuple[str, ...]) -> DataFrame:
    """Ledger spend of the product lines per day, for the given channels."""
    names = [(product, line) for product, line in PRODUCT_VERTICAL.items() if line != BRAND_LABEL]
    products = spark.createDataFrame(names, "product string, vertical string")
    return (daily_spend_by_channel(spark, data_dir).where(F.col("channel").isin(list(channels)))
            .join(products, "product").select("vertical", "channel", "day", "cost"))


def spend_order_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of daily spend with orders up to two weeks later, per line and channel."""
    return response.correlation_by_lag(
        line_orders(spark, data_dir), line_spend(spark, data_dir, BRAND_SPEND_CHANNELS))


def spend_response(spark: SparkSession, data_dir: str, carry: float = 0.5) -> DataFrame:
    """Orders that each channel's spend brought, with their standard error and cost."""
    return response.orders_gained(
        line_orders(spark, data_dir), line_spend(spark, data_dir, SPEND_CHANNELS), carry)
