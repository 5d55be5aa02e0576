"""Channel report: budget, orders, units, cost per order and unit, order share.

One plan serves every product line and every reporting period.  The fixed
channel layout is a small dimension carrying each line's profile fields as
columns; the measures (order-grain aggregate of the attributed facts, ledger
spend, ad-panel orders) are joined onto it and the cells are column
expressions.  Only the fact aggregation shuffles data that grows with the
input; everything after it is report-sized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlens.functions.ratios import safe_ratio
from chanlens.operators.joins import join_keys
from chanlens.operators.measures import MONEY, block_measures, measures
from chanlens.sources.sinks import in_one_file
from chanlens.profiles import (
    BRAND_LABEL, BRAND_LAYOUT, BRAND_PRODUCT, BRAND_SPEND_CHANNELS, CHANNEL_LABEL, PROFILES,
    REPORT_ORDER, ZERO_ORDER_CHANNELS, Period,
)

REPORT_COLUMNS = ("vertical", "channel", "budget", "orders", "units", "cpo", "cpt",
                  "order_share")

_LAYOUT_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),           # conformed vertical key ('brand' for brand)
    T.StructField("vertical", T.StringType()),      # vertical name in the report
    T.StructField("channel", T.StringType()),
    T.StructField("vertical_pos", T.IntegerType()),
    T.StructField("channel_pos", T.IntegerType()),
    T.StructField("product", T.StringType()),
    T.StructField("label", T.StringType()),         # attribution label the row reads
    T.StructField("factor", T.IntegerType()),
    T.StructField("voucher_once", T.BooleanType()),
    T.StructField("cohort", T.BooleanType()),
    T.StructField("net_offline", T.BooleanType()),
    T.StructField("guard", T.StringType()),
    T.StructField("cross_null", T.BooleanType()),
    T.StructField("brand", T.BooleanType()),
])


def layout_rows(lines: Sequence[str], include_brand: bool) -> list[tuple]:
    rows = []
    for name in lines:
        p = PROFILES[name]
        vpos = REPORT_ORDER.index(p.label)
        for cpos, channel in enumerate(p.layout):
            rows.append((p.name, p.label, channel, vpos, cpos, p.product,
                         CHANNEL_LABEL.get(channel), p.discount_factor, p.voucher_once,
                         p.cohort is not None, p.blended_net_offline, p.guard,
                         p.cross_sell == "null", False))
    if include_brand:
        vpos = REPORT_ORDER.index(BRAND_LABEL)
        for cpos, channel in enumerate(BRAND_LAYOUT):
            rows.append((BRAND_LABEL, BRAND_LABEL, channel, vpos, cpos, BRAND_PRODUCT, None, 1,
                         False, False, False, "none", False, True))
    return rows


def layout_frame(spark: SparkSession, lines: Sequence[str], include_brand: bool,
                 periods: Sequence[Period]) -> DataFrame:
    layout = spark.createDataFrame(layout_rows(lines, include_brand), _LAYOUT_SCHEMA)
    keys = F.array(*[F.lit(p.key) for p in periods])
    return layout.withColumn("period", F.explode(keys))


def _spread_periods(df: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Measures of unwindowed lines (null period) apply to every period."""
    every = F.array(*[F.lit(p.key) for p in periods])
    return df.withColumn(
        "period",
        F.explode(F.when(F.col("period").isNull(), every).otherwise(F.array("period"))))


def _in(channel: Column, names: Sequence[str]) -> Column:
    return channel.isin(list(names))


def assemble_report(
    layout: DataFrame,
    attributed: DataFrame | None,
    spend: DataFrame,
    panel: DataFrame,
    periods: Sequence[Period],
) -> DataFrame:
    """Fill the channel layout from the attributed facts, spend and panel orders.

    ``attributed`` carries vertical, period, label, order_id, discount, units and
    in_cohort; ``spend`` is (product, period, channel, cost) already scaled;
    ``panel`` is (vertical, period, panel_orders).  Returns the report rows with
    the layout's ``period``, ``vertical_pos`` and ``channel_pos`` for ordering.
    """
    panel = panel.select(F.col("vertical").alias("key"), "period", "panel_orders")
    spend = spend.select("product", "period", "channel", F.col("cost").alias("spend"))
    if attributed is not None:
        blocks = _spread_periods(block_measures(measures(attributed)), periods)
        df = join_keys(layout, blocks.withColumnRenamed("vertical", "key"), ["key", "period"])
        stats = F.when(F.col("label").isNotNull(),
                       F.try_element_at(F.col("labels"), F.col("label")))
        df = df.withColumns({c: stats[c] for c in ("orders", "units", "disc_rows", "disc_once")})
    else:
        # Spend-only blocks (brand): no sales measures.
        df = layout.withColumns({
            "orders": F.lit(None).cast("long"), "units": F.lit(None).cast("double"),
            "disc_rows": F.lit(None).cast(MONEY), "disc_once": F.lit(None).cast(MONEY),
            "line_orders": F.lit(None).cast("long"), "line_units": F.lit(None).cast("double"),
            "cohort_orders": F.lit(None).cast("long"),
            "line_cohort_units": F.lit(None).cast("double")})
    df = join_keys(df, panel, ["key", "period"])
    df = join_keys(df, spend, ["product", "period", "channel"])

    ch = F.col("channel")
    brand = F.col("brand")
    cross_null = (ch == "cross_sell") & F.col("cross_null")
    zero_ch = _in(ch, ZERO_ORDER_CHANNELS)
    label_ch = _in(ch, list(CHANNEL_LABEL))
    S = F.coalesce(F.col("spend"), F.lit(0).cast(MONEY))
    voucher = F.when(F.col("voucher_once"), F.col("disc_once")).otherwise(F.col("disc_rows"))
    D = F.coalesce(voucher, F.lit(0).cast(MONEY)) * F.col("factor")
    P = F.coalesce(F.col("panel_orders"), F.lit(0))
    O_tot = F.coalesce(F.col("line_orders"), F.lit(0))
    U_tot = F.coalesce(F.col("line_units"), F.lit(0.0))
    basket = F.when(F.col("cohort"), safe_ratio(F.col("line_cohort_units"), F.col("cohort_orders"))
                    ).otherwise(safe_ratio(U_tot, O_tot))

    budget = (F.when(brand, F.when(_in(ch, BRAND_SPEND_CHANNELS), S)
                     .when(ch == "other", F.lit(0).cast(MONEY)))
              .when(cross_null, F.lit(None))
              .when(ch == "affiliate", D + S)
              .when(_in(ch, ["loyalty", "crm", "campaign", "cross_sell", "other_voucher"]), D)
              .when(ch == "other", F.lit(0).cast(MONEY))
              .when(ch == "total", F.lit(None))
              .otherwise(S)).cast("decimal(24,2)")
    orders_c = (F.when(brand | cross_null | (ch == "offline"), F.lit(None).cast("long"))
                .when(ch == "adwords", P)
                .when(label_ch, F.coalesce(F.col("orders"), F.lit(0)))
                .when(zero_ch, F.lit(0))
                .when(ch == "total", O_tot))
    units_c = (F.when(brand | cross_null | (ch == "offline"), F.lit(None).cast("double"))
               .when(ch == "adwords", P * basket)
               .when(label_ch, F.coalesce(F.col("units"), F.lit(0.0)))
               .when(zero_ch, F.lit(0.0))
               .when(ch == "total", U_tot))
    df = df.withColumns({"budget": budget, "orders": orders_c.cast("long"),
                         "units": units_c.cast("double")})

    block = Window.partitionBy("key", "period")
    not_total = ch != "total"
    total_budget = F.sum(F.when(not_total, F.col("budget"))).over(block)
    offline_budget = F.coalesce(F.sum(F.when(ch == "offline", F.col("budget"))).over(block),
                                F.lit(0))
    df = df.withColumn("budget", F.when(ch == "total", total_budget).otherwise(F.col("budget")))
    blended = F.col("budget") - F.when(F.col("net_offline"), offline_budget).otherwise(F.lit(0))

    guard = F.col("guard")
    zero_div = (guard == "zero_fill") | ((guard == "channels_zero") & not_total)

    def ratio(num: Column, den: Column, keep_zero: Column) -> Column:
        return F.when(keep_zero & (den == 0), F.lit(0.0)).otherwise(safe_ratio(num, den))

    fixed_zero = zero_ch | (ch == "other")
    no_ratio = brand | cross_null | (ch == "offline")
    ov_guard = (guard == "other_voucher_cpo") & (ch == "other_voucher")
    cpo = (F.when(no_ratio, F.lit(None).cast("double"))
           .when(fixed_zero, F.lit(0.0))
           .when(ch == "total", ratio(blended, F.col("orders"), zero_div))
           .otherwise(ratio(F.col("budget"), F.col("orders"), zero_div | ov_guard)))
    cpt = (F.when(no_ratio, F.lit(None).cast("double"))
           .when(fixed_zero, F.lit(0.0))
           .when(ch == "total", ratio(blended, F.col("units"), zero_div))
           .otherwise(ratio(F.col("budget"), F.col("units"), zero_div)))
    share = (F.when(no_ratio, F.lit(None).cast("double"))
             .when(zero_ch, F.lit(0.0))
             .otherwise(ratio(F.col("orders"), O_tot, guard == "zero_fill")))
    df = df.withColumns({"cpo": cpo, "cpt": cpt, "order_share": share})

    fill = guard == "zero_fill"
    out = df.select(
        "period", "vertical_pos", "channel_pos", "vertical", "channel",
        F.when(fill, F.coalesce(F.col("budget"), F.lit(0))).otherwise(F.col("budget"))
         .cast("double").alias("budget"),
        F.when(fill, F.coalesce(F.col("orders"), F.lit(0))).otherwise(F.col("orders"))
         .cast("long").alias("orders"),
        *[F.when(fill, F.coalesce(F.col(c), F.lit(0.0))).otherwise(F.col(c))
          .cast("double").alias(c) for c in ("units", "cpo", "cpt", "order_share")],
    )
    return out


def ordered_report(report: DataFrame, with_period: bool = False) -> DataFrame:
    """Report rows in the written order: lines in report order, channels in layout order."""
    keys = (["period"] if with_period else []) + ["vertical_pos", "channel_pos"]
    cols = (["period"] if with_period else []) + list(REPORT_COLUMNS)
    return in_one_file(report, *keys).select(*cols)
