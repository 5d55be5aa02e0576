"""Customer-side jobs: which channels bring in customers the line had not seen before.

A customer is the last ten characters of the export's phone number, so the
same number written with or without a leading zero or country code is one
customer.  A customer is new in a window when none of their kept rows of that
line falls before the window's first day.  Flight invoices carry the booking
system's own new-customer flag, which is used where it is filled; lines without
a phone column (bus) have no new customers to count, so their counts are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlens.functions.text import phone_suffix
from chanlens.operators.attribution import attributed_sales
from chanlens.operators.measures import dealt_by, label_totals, measures, voucher_cost
from chanlens.plans.actuals import channel_report
from chanlens.profiles import (
    CHANNEL_LABEL, DEFAULT_END, DEFAULT_START, PROFILES, as_date, single_period,
)


def customer_key(phone: str = "phone") -> Column:
    """The customer a row belongs to: the phone's last ten characters, null when blank."""
    cleaned = F.nullif(F.regexp_replace(F.col(phone), r"\s", ""), F.lit(""))
    return phone_suffix(cleaned)


def first_seen(history: DataFrame) -> DataFrame:
    """The first day each (line, customer) has a kept row; rows without a customer are left out.

    Most customers have few rows, so these are dealt out by customer before they are reduced.
    """
    days = (history.where(F.col("customer").isNotNull() & F.col("day").isNotNull())
            .select("vertical", "customer", "day"))
    return (dealt_by(days, "vertical", "customer")
            .groupBy("vertical", "customer").agg(F.min("day").alias("first_day")))


def new_customer_orders(window_rows: DataFrame, seen: DataFrame, start) -> DataFrame:
    """One row per (line, label, order, customer) of the window with its new-customer flag.

    The window rows are first reduced to that grain in a hash aggregate (so the
    join carries one row per order, not one per ticket) and then joined to the
    first day of their customer; a customer is new when that day is not before
    ``start``.  The flight export's own flag wins where it is filled.  An order
    whose rows carry two phone numbers keeps a row for each.  Orders without a
    customer match nothing and are dealt out by their id, so that they do not all meet.
    """
    rows = (window_rows.where(F.col("order_id").isNotNull())
            .select("vertical", "label", "order_id", "customer", "new_user"))
    orders = (dealt_by(rows, "order_id")
              .groupBy("vertical", "label", "order_id", "customer")
              .agg(F.max(F.col("new_user").cast("int")).alias("flagged")))
    owner = F.coalesce("customer", F.concat(F.lit("no customer "), "order_id"))
    joined = dealt_by(orders.withColumn("owner", owner), "vertical", "owner").join(
        seen.withColumnRenamed("customer", "owner"), ["vertical", "owner"], "left")
    by_history = F.when(F.col("customer").isNotNull(),
                        F.col("first_day") >= F.lit(as_date(start)))
    is_new = F.when(F.col("flagged").isNotNull(), F.col("flagged") == 1).otherwise(by_history)
    return joined.select("vertical", "label", "order_id", "customer", is_new.alias("is_new"))


def bought_between(spark: SparkSession, data_dir: str, lo, hi) -> DataFrame:
    """The rows the report keeps whose day lies in ``lo..hi``, on every line.

    The report itself reads the whole export of lines without a sales window.
    """
    rows = attributed_sales(spark, data_dir, single_period(lo, hi))
    return rows.where(F.col("day").between(F.lit(lo), F.lit(hi)))


def new_customer_counts(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                        end=DEFAULT_END, line_totals: bool = False) -> DataFrame:
    """Per line and label of the window: orders, known_orders, new_orders, new_customers.

    New counts are null where no order's newness is known.  With
    ``line_totals`` each line also gets a row labelled ``total`` that counts
    every order and customer once over all labels (not a sum of the label rows).
    """
    lo, hi = as_date(start), as_date(end)
    history = attributed_sales(spark, data_dir, None).withColumn("customer", customer_key())
    window_rows = bought_between(spark, data_dir, lo, hi).withColumn("customer", customer_key())
    flagged = new_customer_orders(window_rows, first_seen(history), lo)
    return count_new_customers(flagged, line_totals)


def count_new_customers(flagged: DataFrame, line_totals: bool = False) -> DataFrame:
    """Count the output of ``new_customer_orders`` per line and label (and ``total``).

    Exact distinct counts in two hash-aggregate steps each: orders are first
    reduced to one row per (line, label, order) with "newness known" and "new"
    flags, and new customers to one row per (line, label, customer); the second
    step only counts rows.  For line totals every row is read twice, once under
    its label and once under ``total``, so an order or customer seen under two
    labels counts once in the total.
    """
    keyed = flagged.select(
        "vertical", "order_id", "customer", "is_new",
        (F.explode(F.array(F.col("label"), F.lit("total"))) if line_totals
         else F.col("label")).alias("label"))
    orders = (dealt_by(keyed, "order_id").groupBy("vertical", "label", "order_id")
              .agg(F.max(F.col("is_new").isNotNull()).alias("known"),
                   F.max(F.coalesce(F.col("is_new"), F.lit(False))).alias("new"))
              .groupBy("vertical", "label")
              .agg(F.count(F.lit(1)).alias("orders"),
                   F.count_if("known").alias("known_orders"),
                   F.count_if("new").alias("new_orders")))
    customers = (dealt_by(keyed.where(F.col("is_new") & F.col("customer").isNotNull()), "customer")
                 .groupBy("vertical", "label", "customer").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("vertical", "label").agg(F.count(F.lit(1)).alias("new_customers")))
    counts = orders.join(customers, ["vertical", "label"], "left")
    known = F.col("known_orders") > 0
    return counts.select(
        "vertical", "label", F.col("orders").cast("long"), F.col("known_orders").cast("long"),
        F.when(known, F.col("new_orders")).cast("long").alias("new_orders"),
        F.when(known, F.coalesce(F.col("new_customers"), F.lit(0))).cast("long")
         .alias("new_customers"))


def voucher_cost_per_new_customer(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                                  end=DEFAULT_END) -> DataFrame:
    """Voucher cost per new customer for each line and channel label in a window.

    The window keeps the channel report's rows of those days, on every line.  Columns:
    vertical, label, orders, known_orders (orders whose newness is known),
    new_orders (orders with a new customer), new_customers (distinct phone
    numbers among new orders), voucher_cost (as the report counts it) and
    cost_per_new_customer (null when no new customer).  New counts are null
    where no order's newness is known.
    """
    lo, hi = as_date(start), as_date(end)
    counts = new_customer_counts(spark, data_dir, lo, hi)
    windowed = bought_between(spark, data_dir, lo, hi)
    cost = (label_totals(measures(windowed, ["vertical"]))
            .select("vertical", "label", voucher_cost().alias("voucher_cost")))
    out = counts.join(cost, ["vertical", "label"], "full")
    return out.select(
        "vertical", "label",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("known_orders", F.lit(0)).cast("long").alias("known_orders"),
        "new_orders", "new_customers",
        F.coalesce("voucher_cost", F.lit(0.0)).alias("voucher_cost"),
        F.try_divide(F.col("voucher_cost"), F.col("new_customers").cast("double"))
         .alias("cost_per_new_customer"))


def report_cost_per_new_customer(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                                 end=DEFAULT_END) -> DataFrame:
    """Each channel report row's budget per new customer of the label the row reads.

    The report's budget already combines ledger spend and voucher cost the way
    each channel is charged (affiliate: both; voucher channels: voucher cost;
    the rest: spend).  Rows whose channel reads no attribution label (paid
    search, SEO, offline and the like) or whose line has no phone numbers get
    null new customers; the total row counts each new customer of the line
    once.  All lines count the window's days only.  Columns: vertical, channel, budget, orders,
    new_customers and
    cost_per_new_customer, in report order.
    """
    lo, hi = as_date(start), as_date(end)
    in_window = F.col("day").between(F.lit(lo), F.lit(hi))
    report = channel_report(spark, data_dir, single_period(lo, hi), include_brand=False,
                            extra_filters=dict.fromkeys(PROFILES, in_window))
    read = dict(CHANNEL_LABEL, total="total")
    pairs = [(p.label, p.name, channel, label) for p in PROFILES.values()
             for channel, label in read.items()]
    labels = spark.createDataFrame(
        pairs, "vertical string, key string, channel string, label string")
    counts = new_customer_counts(spark, data_dir, lo, hi, line_totals=True).select(
        F.col("vertical").alias("key"), "label", "new_customers")
    joined = (report.join(labels, ["vertical", "channel"], "left")
              .join(counts, ["key", "label"], "left"))
    return (joined.orderBy("vertical_pos", "channel_pos")
            .select("vertical", "channel", "budget", "orders", "new_customers",
                    F.try_divide(F.col("budget").cast("double"),
                                 F.col("new_customers").cast("double"))
                     .alias("cost_per_new_customer")))


def retention_counts(window_rows: DataFrame, history: DataFrame, start, end) -> DataFrame:
    """New customers per (line, label) of a window and how many order again in the next one.

    ``window_rows`` are the window's kept rows and ``history`` all kept rows,
    both with a ``customer`` column.  The next window has the same number of
    days and starts the day after ``end``.  A customer counts under every
    label they bought with in the window; the ``total`` row of a line counts
    each customer once (every customer row is read under its label and under
    ``total``).  Each customer is reduced to one row per label in a hash
    aggregate before the rows are counted.
    """
    lo, hi = as_date(start), as_date(end)
    days = (hi - lo).days + 1
    nxt_lo = F.date_add(F.lit(hi), 1)
    nxt_hi = F.date_add(F.lit(hi), days)
    per_customer = (history.where(F.col("customer").isNotNull() & F.col("day").isNotNull())
                    .groupBy("vertical", "customer")
                    .agg(F.min("day").alias("first_day"),
                         F.max(F.col("day").between(nxt_lo, nxt_hi).cast("int"))
                          .alias("came_back")))
    bought = (window_rows.where(F.col("customer").isNotNull())
              .groupBy("vertical", "label", "customer").agg(F.count(F.lit(1)).alias("rows")))
    new = (bought.join(per_customer, ["vertical", "customer"])
           .where(F.col("first_day") >= F.lit(lo)))
    keyed = new.select("vertical", "customer", "came_back",
                       F.explode(F.array(F.col("label"), F.lit("total"))).alias("label"))
    counts = (keyed.groupBy("vertical", "label", "customer")
              .agg(F.max("came_back").alias("came_back"))
              .groupBy("vertical", "label")
              .agg(F.count(F.lit(1)).alias("new_customers"),
                   F.count_if(F.col("came_back") == 1).alias("returning")))
    return counts.select(
        "vertical", "label",
        F.col("new_customers").cast("long"), F.col("returning").cast("long"),
        F.try_divide(F.col("returning").cast("double"), F.col("new_customers").cast("double"))
         .alias("retention"),
        nxt_lo.alias("next_start"), nxt_hi.alias("next_end"))


def new_customer_retention(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                           end=DEFAULT_END) -> DataFrame:
    """Share of each label's new customers in a window who buy again in the next window.

    Weighs cheap acquisition against repeat business: a channel that brings
    many new customers who never return costs more per lasting customer than
    its cost per new customer suggests.  New means first seen by phone suffix
    (the export flag is not used, since retention needs the customer's
    identity); lines without phone numbers have no rows.  When the next window
    runs past the data, ``returning`` only covers the days the data holds.
    """
    lo, hi = as_date(start), as_date(end)
    history = attributed_sales(spark, data_dir, None).withColumn("customer", customer_key())
    window_rows = bought_between(spark, data_dir, lo, hi).withColumn("customer", customer_key())
    return retention_counts(window_rows, history, lo, hi)
