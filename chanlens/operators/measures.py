"""Order-grain aggregation behind every sales measure.

Distinct orders are not additive, so the facts are reduced in one chain:

1. per (keys, order, label, voucher amount): rows, units, cohort rows and units;
2. each of these rows keyed twice - by order and label for the label rows, by
   order alone for the line rows - and summed, with the discount counted per row
   (``disc_rows``) and once per distinct amount (``disc_once``);
3. the same reduced per label and per line, so an order with two labels counts
   once in the line total.

There are about as many orders as rows, so reducing them where they are read would
fill memory and save little.  The rows are dealt out by order first, over as many
tasks as the session shuffles to; the steps by order then run where the rows are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlens.profiles import PROFILES

MONEY = "decimal(20,2)"

LABEL_STATS = ("rows", "units", "disc_rows", "disc_once", "cohort_rows", "cohort_units")


# What the rows of an order have in common (see ``dealt_by_order``).
ORDER = ("order_id", "spread")


def dealt_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal keys in one partition, over as many partitions as the session shuffles to.

    For steps with about as many groups as rows.  Spark would reduce those where they are read
    and merge small partitions, so that a task's memory grew with the input.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def dealt_by_order(rows: DataFrame) -> DataFrame:
    """The rows of an order in one partition, with ``spread``, a hash of the order.

    Rows without an order would all meet.  Their ``spread`` deals them out by amount and, where
    there is none, leaves those together that are read together; group by it as well as by the
    order.
    """
    spread = (F.when(F.col("order_id").isNotNull(), F.hash("order_id"))
              .when(F.col("amount").isNotNull(), F.hash("amount"))
              .otherwise(F.spark_partition_id()))
    return dealt_by(rows.withColumn("spread", spread), "spread")


def amount_grain(attributed: DataFrame, keys: Sequence[str] = ("vertical", "period")
                 ) -> DataFrame:
    """Step 1: one row per (keys, order, label, amount) with rows, units and cohort sums.

    Partial results of this step (for instance one per streaming batch) can be
    stacked and merged again with ``merge_amounts``.
    """
    rows = attributed.select(*keys, "order_id", "label", F.col("discount").cast(MONEY).alias("amount"),
                             "units", "in_cohort")
    return (dealt_by_order(rows).groupBy(*keys, *ORDER, "label", "amount")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("units").alias("units"),
                 F.count_if("in_cohort").alias("cohort_rows"),
                 F.sum(F.when(F.col("in_cohort"), F.col("units"))).alias("cohort_units")))


def merge_amounts(amounts: DataFrame, keys: Sequence[str] = ("vertical", "period")
                  ) -> DataFrame:
    """Merge stacked step-1 partials so each (keys, order, label, amount) is one row."""
    return (dealt_by_order(amounts).groupBy(*keys, *ORDER, "label", "amount")
            .agg(*[F.sum(c).alias(c) for c in ("rows", "units", "cohort_rows", "cohort_units")]))


def _label_stats() -> list[Column]:
    """``LABEL_STATS`` from step-1 rows; each distinct amount of an order counts once."""
    return [F.sum("rows").alias("rows"),
            F.sum("units").alias("units"),
            F.sum(F.col("amount") * F.col("rows")).alias("disc_rows"),
            F.sum("amount").alias("disc_once"),
            F.sum("cohort_rows").alias("cohort_rows"),
            F.sum("cohort_units").alias("cohort_units")]


def order_label_grain(attributed: DataFrame, keys: Sequence[str] = ("vertical", "period"),
                      ) -> DataFrame:
    """One row per (keys, order, label) with rows, units and both voucher costs.

    Rows without an order are in several parts, told apart by ``spread``.
    """
    return amount_grain(attributed, keys).groupBy(*keys, *ORDER, "label").agg(*_label_stats())


def order_grain(attributed: DataFrame, keys: Sequence[str] = ("vertical", "period")
                ) -> DataFrame:
    """One row per (keys, order): its label entries, paid-search and voucher flags.

    Rows without an order are in several parts, told apart by ``spread``.
    """
    keys = list(keys)
    per_label = order_label_grain(attributed, keys)
    entry = F.struct(F.col("label"), *[F.col(c) for c in LABEL_STATS])
    return (per_label.groupBy(*keys, *ORDER)
            .agg(F.collect_list(entry).alias("entries"),
                 (F.max(F.col("cohort_rows")) > 0).alias("in_cohort"),
                 F.max(F.col("label") != "organic").alias("voucher_label")))


def measures(attributed: DataFrame, keys: Sequence[str] = ("vertical", "period")) -> DataFrame:
    """Per-label and per-line measures in one table.

    Columns: keys, label (null on line rows), is_line, orders (label rows: orders
    with that label; line rows: distinct orders over all labels), rows, units,
    disc_rows, disc_once (0 over none), cohort_rows, cohort_units, and on line
    rows cohort_orders and overlap_orders (cohort orders with a non-organic label).
    Null order ids never count as orders.

    Each row of the first step is read twice: once keyed by its order and label (label
    rows) and once by its order (line rows), so both levels come out of the same
    two hash aggregates and the facts are aggregated once.
    """
    return measures_from_amounts(amount_grain(attributed, keys), keys)


def measures_from_amounts(amounts: DataFrame,
                          keys: Sequence[str] = ("vertical", "period")) -> DataFrame:
    """``measures`` from the rows of ``amount_grain`` or ``merge_amounts``."""
    keys = list(keys)
    doubled = amounts.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("is_line"))
    line = F.col("is_line")
    first = (doubled
             .groupBy(*keys, *ORDER, "is_line", F.when(~line, F.col("label")).alias("label_key"))
             .agg(*_label_stats(),
                  (F.max(F.col("cohort_rows")) > 0).alias("in_cohort"),
                  F.max(F.col("label") != "organic").alias("voucher_label")))
    counted = F.col("order_id").isNotNull()
    out = (first
           .groupBy(*keys, "is_line", F.col("label_key").alias("label"))
           .agg(F.count_if(counted).alias("orders"),
                F.sum("rows").alias("rows"),
                F.sum("units").alias("units"),
                F.coalesce(F.sum("disc_rows"), F.lit(0).cast(MONEY)).alias("disc_rows"),
                F.coalesce(F.sum("disc_once"), F.lit(0).cast(MONEY)).alias("disc_once"),
                F.sum("cohort_rows").alias("cohort_rows"),
                F.coalesce(F.sum("cohort_units"), F.lit(0.0)).alias("cohort_units"),
                F.count_if(line & counted & F.col("in_cohort")).alias("cohort_orders"),
                F.count_if(line & counted & F.col("in_cohort") & F.col("voucher_label"))
                 .alias("overlap_orders")))
    return out.select(*keys, "label", "is_line", "orders", "rows", "units", "disc_rows",
                      "disc_once", "cohort_rows", "cohort_units", "cohort_orders",
                      "overlap_orders")


def label_totals(m: DataFrame) -> DataFrame:
    """The per-label rows of ``measures``."""
    return m.where(~F.col("is_line")).drop("is_line", "cohort_orders", "overlap_orders")


def line_totals(m: DataFrame) -> DataFrame:
    """The per-line rows of ``measures``."""
    return m.where(F.col("is_line")).drop("is_line", "label")


def block_measures(m: DataFrame, keys: Sequence[str] = ("vertical", "period")) -> DataFrame:
    """Fold ``measures`` into one row per block (keys): a label -> stats map and line totals.

    The map holds at most one entry per attribution label, so a block row stays
    small however many orders it covers.
    """
    keys = list(keys)
    stats = F.struct("orders", "units", "disc_rows", "disc_once")
    line = F.col("is_line")
    return m.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.when(~line, F.struct(F.col("label"), stats))))
         .alias("labels"),
        F.max(F.when(line, F.col("orders"))).alias("line_orders"),
        F.max(F.when(line, F.col("units"))).alias("line_units"),
        F.max(F.when(line, F.col("cohort_orders"))).alias("cohort_orders"),
        F.max(F.when(line, F.col("cohort_units"))).alias("line_cohort_units"))


def voucher_cost(vertical: Column | str = "vertical") -> Column:
    """Each line's voucher cost from label totals: per row or once per order, times its factor."""
    vertical = F.col(vertical) if isinstance(vertical, str) else vertical
    once = vertical.isin([p.name for p in PROFILES.values() if p.voucher_once])
    factor = F.lit(1)
    for p in PROFILES.values():
        if p.discount_factor != 1:
            factor = F.when(vertical == p.name, F.lit(p.discount_factor)).otherwise(factor)
    return (F.when(once, F.col("disc_once")).otherwise(F.col("disc_rows")) * factor).cast("double")
