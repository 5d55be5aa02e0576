"""Customers across product lines: what won them, what they buy, and where they buy next.

A customer is the last ten characters of the phone number that an export holds, so one profile
covers all lines with a phone column; bus has none.  Rows are those the channel report keeps,
over the whole span of the exports.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlens.functions.text import is_blank, phone_suffix
from chanlens.operators.attribution import attributed_sales
from chanlens.profiles import PROFILES
from chanlens.sources.exports import EXPORT_COLUMNS

# Lines and labels in code-point order, so that a smaller position is a smaller name.
PHONE_LINES = sorted(name for name, columns in EXPORT_COLUMNS.items() if columns["phone"])
LABELS = sorted({label for line in PHONE_LINES for *_, label in PROFILES[line].rules}
                | {"other_voucher", "organic"})


def customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept and labelled rows with a readable time and a phone number, as ``customer``."""
    rows = attributed_sales(spark, data_dir, None, PHONE_LINES)
    return (rows.where(F.col("sold_at").isNotNull() & ~is_blank("phone"))
            .withColumn("customer", phone_suffix("phone")))


def _position(names: list[str], column: str) -> Column:
    return F.array_position(F.array(*map(F.lit, names)), F.col(column)) - 1


def _micros(time: str) -> Column:
    """Microseconds since 1970 by the clock that the time was read from, in no time zone."""
    time = F.col(time)
    minutes = (F.unix_date(time.cast("date")).cast("decimal(10,0)") * 1440
               + F.hour(time) * 60 + F.minute(time))
    return ((minutes * 60 + F.date_part(F.lit("SECOND"), time)) * 1_000_000).cast("decimal(20,0)")


def profiles(sales: DataFrame) -> DataFrame:
    """One row per customer from rows of ``customer_sales``.

    Rows are first reduced to orders, which spreads a customer with very many rows over all
    tasks, then to customers.  Time, line and label of a row are joined into one number whose
    order is theirs: its minimum is the earliest row with ties broken by name, and Spark keeps
    numbers in hash aggregates, where it would sort all rows to compare texts.
    """
    line = _position(PHONE_LINES, "vertical")
    place = line * len(LABELS) + _position(LABELS, "label")
    places = len(PHONE_LINES) * len(LABELS)
    rank = (_micros("sold_at") * places + place).cast("decimal(24,0)")
    orders = (sales.withColumns({"rank": rank, "line": F.pow(F.lit(2), line).cast("int")})
              .groupBy("customer", "line", "order_id")
              .agg(F.min("rank").alias("rank"), F.min("sold_at").alias("first_at"),
                   F.max("sold_at").alias("last_at"),
                   F.max(F.col("code").isNotNull()).alias("voucher")))
    known = F.col("order_id").isNotNull()
    customers = (orders.groupBy("customer")
                 .agg(F.min("rank").alias("rank"), F.min("first_at").alias("first_at"),
                      F.max("last_at").alias("last_at"), F.count_if(known).alias("orders"),
                      F.count_if(known & F.col("voucher")).alias("voucher_orders"),
                      F.bit_or("line").alias("lines")))
    first = F.pmod(F.col("rank"), F.lit(places)).cast("int")
    names = F.array(*map(F.lit, PHONE_LINES))
    bought = F.filter(names, lambda _, i: F.getbit(F.col("lines"), i) == 1)
    return customers.select(
        "customer", F.col("first_at").cast("date").alias("first_day"),
        F.get(names, F.floor(first / len(LABELS)).cast("int")).alias("first_vertical"),
        F.get(F.array(*map(F.lit, LABELS)), first % len(LABELS)).alias("first_label"),
        F.col("last_at").cast("date").alias("last_day"), "orders", "voucher_orders",
        bought.alias("verticals"))


def line_changes(sales: DataFrame) -> DataFrame:
    """How many customers start in one line and later in another, per ordered pair of lines.

    One row per customer holds their first purchase in every line; a single aggregate over those
    rows compares them pair by pair, so no customer is joined with themselves.
    """
    starts = (sales.groupBy("customer")
              .agg(*[F.min(F.when(F.col("vertical") == name, F.col("sold_at"))).alias(name)
                     for name in PHONE_LINES]))
    pairs = list(permutations(PHONE_LINES, 2))

    def moved(one: str, other: str) -> Column:
        return F.coalesce(F.col(one) < F.col(other), F.lit(False))

    counts = starts.agg(
        *[F.count(name).alias(name) for name in PHONE_LINES],
        *[F.count_if(moved(*pair)).alias("-".join(pair)) for pair in pairs],
        *[F.avg(F.when(moved(*pair), F.datediff(F.col(pair[1]).cast("date"),
                                                F.col(pair[0]).cast("date")))).alias("days-" + "-".join(pair))
          for pair in pairs])
    rows = F.array(*[
        F.struct(F.lit(one).alias("from_vertical"), F.lit(other).alias("to_vertical"),
                 F.col(f"{one}-{other}").alias("customers"), F.col(one).alias("from_customers"),
                 F.try_divide(F.col(f"{one}-{other}"), F.col(one)).alias("share"),
                 F.col(f"days-{one}-{other}").alias("avg_days"))
        for one, other in pairs])
    return counts.select(F.inline(rows)).where(F.col("customers") > 0)


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's first purchase and its channel, last purchase, orders and lines."""
    return profiles(customer_sales(spark, data_dir))


def cross_line_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who start in one product line and later buy in another, and how much later."""
    return line_changes(customer_sales(spark, data_dir))
