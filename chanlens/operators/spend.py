"""Ledger spend per product and channel, and checks of the channel map.

The ledger joins the channel map on the exact action text; every matching map
row counts, so an action listed twice doubles its spend (``channel_map_check``
finds such actions) and an unmapped action vanishes (``unmapped_spend`` lists
it).  All costs are decimals, multiplied by the ledger's unit factor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlens.profiles import SPEND_FACTOR, Period
from chanlens.sources.ledger import in_days

COST = "decimal(22,2)"


def scaled_cost(total, factor: int = SPEND_FACTOR):
    return (total * F.lit(factor)).cast(COST)


def mapped_spend(typed: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Typed ledger rows inner-joined to every map row of their action."""
    lookup = channel_map.select(F.col("action").alias("_action"), "channel")
    return typed.join(lookup, typed["action"] == lookup["_action"], "inner").drop("_action")


def spend_by_channel(typed: DataFrame, channel_map: DataFrame, start=None, end=None) -> DataFrame:
    """Spend per (product, channel type) for days in start..end: joined rows and cost."""
    rows = mapped_spend(in_days(typed, start, end), channel_map)
    return (rows.groupBy("product", "channel")
            .agg(F.count(F.lit(1)).alias("rows"), scaled_cost(F.sum("cost")).alias("cost")))


def daily_spend_by_channel(typed: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Spend per (day, product, channel type) over the whole ledger."""
    rows = mapped_spend(typed, channel_map)
    return (rows.groupBy("day", "product", "channel")
            .agg(F.count(F.lit(1)).alias("rows"), scaled_cost(F.sum("cost")).alias("cost")))


def period_column(periods: Sequence[Period], column: str = "day"):
    expr = None
    for p in periods:
        test = (F.col(column) >= F.lit(p.start)) & (F.col(column) <= F.lit(p.end))
        expr = F.when(test, F.lit(p.key)) if expr is None else expr.when(test, F.lit(p.key))
    return expr


def spend_by_period(typed: DataFrame, channel_map: DataFrame, periods: Sequence[Period]
                    ) -> DataFrame:
    """Spend per (product, period, channel type) for each reporting period."""
    lo, hi = min(p.start for p in periods), max(p.end for p in periods)
    dated = in_days(typed, lo, hi).withColumn("period", period_column(periods))
    rows = mapped_spend(dated.where(F.col("period").isNotNull()), channel_map)
    return (rows.groupBy("product", "period", "channel")
            .agg(F.count(F.lit(1)).alias("rows"), scaled_cost(F.sum("cost")).alias("cost")))


def unmapped_spend(typed: DataFrame, channel_map: DataFrame, start=None, end=None) -> DataFrame:
    """Spend whose action has no exactly equal map row, per (product, action)."""
    actions = channel_map.select(F.col("action").alias("_action")).distinct()
    rows = in_days(typed, start, end)
    lost = rows.join(actions, rows["action"] == actions["_action"], "left_anti")
    return (lost.groupBy("product", "action")
            .agg(F.count(F.lit(1)).alias("rows"), scaled_cost(F.sum("cost")).alias("cost")))


def channel_map_check(channel_map: DataFrame) -> DataFrame:
    """Actions listed on more than one map row, which would multiply their spend."""
    return (channel_map.groupBy(F.col("action").alias("action_in_channels"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("channel").alias("channels"))
            .where(F.col("rows") > 1))


def panel_by_period(panel: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Ad-panel conversions per (vertical, period)."""
    lo, hi = min(p.start for p in periods), max(p.end for p in periods)
    dated = in_days(panel, lo, hi).withColumn("period", period_column(periods))
    return (dated.where(F.col("period").isNotNull()).groupBy("vertical", "period")
            .agg(F.sum("conversions").alias("panel_orders")))
