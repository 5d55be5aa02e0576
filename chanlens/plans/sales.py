"""Sales-side jobs: conformed facts, attribution views, cohorts and voucher analysis.

Every job reads the raw exports of a data folder.  Windows are inclusive days;
``start``/``end`` default to July 2023.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlens.functions.text import phone_suffix
from chanlens.operators.attribution import (
    ATTRIBUTED_COLUMNS, attributed_sales, voucher_prefix_lookup,
)
from chanlens.operators.measures import (
    label_totals, line_totals, measures, order_grain, order_label_grain, voucher_cost,
)
from chanlens.operators.spend import panel_by_period
from chanlens.operators.topk import top_k_per_group
from chanlens.profiles import (
    DEFAULT_END, DEFAULT_START, PROFILES, as_date, single_period,
)
from chanlens.session import job_folder
from chanlens.sources.exports import (
    CONFORMED_COLUMNS, read_csv_exports, read_export, read_exports, sales_rejects, write_conformed,
)
from chanlens.sources.lookups import (
    read_panel_orders, read_voucher_codes,
)
from chanlens.sources.sinks import in_one_file, write_single_csv, write_table
from chanlens.sources.tables import read_table


def _window(start, end):
    return single_period(as_date(start), as_date(end))


def conform_sales_exports(spark: SparkSession, data_dir: str, output_path: str | None = None,
                          rejects_path: str | None = None) -> DataFrame:
    """The six exports as one conformed fact table (one row per export row).

    The table is written partitioned by vertical and day, rows without a readable day
    to ``rejects_path`` (see ``write_conformed``); the result reads both.
    """
    output_path = output_path or job_folder(spark, "conformed-sales", data_dir)
    return write_conformed(read_exports(spark, data_dir), output_path, rejects_path)


def csv_exports_load(spark: SparkSession, csv_dir: str, output_path: str | None = None,
                     line_breaks: bool = True) -> DataFrame:
    """The conformed fact table from CSV exports, as the reporting tool delivers them.

    ``csv_dir`` holds one ``<table>.csv`` per product line, each a file or a folder of files with
    the same header.  Columns may come in any order and beside others; a missing one raises
    ``SchemaMismatch`` before anything is written.  Empty fields and the usual words for a missing
    value are null.  The typed rows are kept beside the table first, so the text is parsed once;
    see ``read_csv`` for ``line_breaks``.
    """
    path = (output_path or job_folder(spark, "csv-sales", csv_dir)).rstrip("/")
    typed = read_csv_exports(spark, csv_dir, line_breaks)
    write_table(typed.select(*CONFORMED_COLUMNS), f"{path}-typed")
    landed = spark.read.schema(typed.select(*CONFORMED_COLUMNS).schema).parquet(f"{path}-typed")
    return write_conformed(landed, path)


def conformed_sales_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows with no order id or no readable time, with the reason."""
    return sales_rejects(read_exports(spark, data_dir))


def attributed_sales_rows(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                          end=DEFAULT_END) -> DataFrame:
    """Kept sale rows of every line for the window, each with its channel label."""
    return attributed_sales(spark, data_dir, _window(start, end)).select(*ATTRIBUTED_COLUMNS)


def _cohort(spark, data_dir, line, start, end) -> DataFrame:
    attributed = attributed_sales(spark, data_dir, _window(start, end), [line])
    cohort = attributed.where(F.col("in_cohort"))
    return cohort.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("units"), F.lit(0.0)).alias("units"),
    ).withColumn("basket", F.try_divide(F.col("units"), F.col("orders").cast("double")))


def hotel_paid_search_cohort(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                             end=DEFAULT_END) -> DataFrame:
    """Hotel bookings credited to paid search and their room nights per booking."""
    return _cohort(spark, data_dir, "hotel", start, end)


def flight_paid_search_cohort(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                              end=DEFAULT_END) -> DataFrame:
    """Flight invoices credited to paid search and their tickets per invoice."""
    return _cohort(spark, data_dir, "flight", start, end)


def channel_orders_units(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                         end=DEFAULT_END) -> DataFrame:
    """Distinct orders, rows and units per line and label, plus a recounted line total."""
    m = measures(attributed_sales(spark, data_dir, _window(start, end)), ["vertical"])
    return m.select("vertical", F.coalesce("label", F.lit("total")).alias("label"), "orders",
                    "rows", "units")


def _voucher_cost(attributed: DataFrame, keys: Sequence[str]) -> DataFrame:
    return label_totals(measures(attributed, keys)).withColumn("voucher_cost", voucher_cost())


def voucher_cost_by_channel(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                            end=DEFAULT_END) -> DataFrame:
    """Voucher cost per line and label: per row, or once per order for ticket exports."""
    attributed = attributed_sales(spark, data_dir, _window(start, end))
    return _voucher_cost(attributed, ["vertical"]).select("vertical", "label", "voucher_cost",
                                                          "orders")


def daily_channel_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders, units and voucher cost per line and label over the whole span."""
    attributed = attributed_sales(spark, data_dir, None).where(F.col("day").isNotNull())
    return _voucher_cost(attributed, ["vertical", "day"]).select(
        "vertical", "day", "label", "orders", "units", "voucher_cost")


def daily_cohort_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid-search cohort basket per line and day, and the panel orders it scales.

    For each line with a paid-search cohort: distinct orders and units of all
    kept rows and of the cohort, both baskets (units per order), the ad panel's
    conversions that day and the paid-search units they imply at the cohort
    basket.  Shows how the scaling factor the monthly report applies moves
    within a month.  Days with sales but no panel row, or panel conversions but
    no sales, are kept (full outer join on line and day).
    """
    lines = [p.name for p in PROFILES.values() if p.cohort is not None]
    attributed = (attributed_sales(spark, data_dir, None, lines)
                  .where(F.col("day").isNotNull()))
    totals = line_totals(measures(attributed, ["vertical", "day"])).select(
        "vertical", "day", "orders", "units", "cohort_orders", "cohort_units")
    panel = (read_panel_orders(spark, data_dir)
             .where(F.col("vertical").isin(lines) & F.col("day").isNotNull())
             .groupBy("vertical", "day").agg(F.sum("conversions").alias("panel_orders")))
    joined = totals.join(panel, ["vertical", "day"], "full")
    cohort_basket = F.try_divide(F.col("cohort_units"), F.col("cohort_orders").cast("double"))
    return joined.select(
        "vertical", "day",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("units", F.lit(0.0)).alias("units"),
        F.try_divide(F.col("units"), F.col("orders").cast("double")).alias("basket"),
        F.coalesce("cohort_orders", F.lit(0)).cast("long").alias("cohort_orders"),
        F.coalesce("cohort_units", F.lit(0.0)).alias("cohort_units"),
        cohort_basket.alias("cohort_basket"),
        F.coalesce("panel_orders", F.lit(0)).cast("long").alias("panel_orders"),
        (F.coalesce("panel_orders", F.lit(0)) * cohort_basket).alias("paid_search_units"))


def order_label_conflicts(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                          end=DEFAULT_END) -> DataFrame:
    """Orders whose rows carry two or more labels, which the report counts in several rows."""
    orders = order_grain(attributed_sales(spark, data_dir, _window(start, end)), ["vertical"])
    conflicts = orders.where(F.col("order_id").isNotNull() & (F.size("entries") >= 2))
    return conflicts.select(
        "vertical", "order_id",
        F.array_sort(F.transform("entries", lambda e: e["label"])).alias("labels"),
        F.aggregate("entries", F.lit(0).cast("long"), lambda acc, e: acc + e["rows"])
         .alias("rows"))


def paid_search_units(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                      end=DEFAULT_END) -> DataFrame:
    """Panel conversions per line scaled by the cohort or overall basket size."""
    periods = _window(start, end)
    totals = line_totals(measures(attributed_sales(spark, data_dir, periods), ["vertical"]))
    cohort_lines = [p.name for p in PROFILES.values() if p.cohort is not None]
    basket = F.when(F.col("vertical").isin(cohort_lines),
                    F.try_divide(F.col("cohort_units"), F.col("cohort_orders").cast("double"))
                    ).otherwise(F.try_divide(F.col("units"), F.col("orders").cast("double")))
    baskets = totals.select("vertical", basket.alias("basket"))
    panel = panel_by_period(read_panel_orders(spark, data_dir), periods).drop("period")
    names = [(p.name, p.label) for p in PROFILES.values()]
    lines = spark.createDataFrame(names, "key string, label string")
    out = (lines.join(panel, lines["key"] == panel["vertical"], "left").drop("vertical")
           .join(baskets, F.col("key") == baskets["vertical"], "left"))
    return out.select(
        F.col("label").alias("vertical"),
        F.coalesce(F.col("panel_orders"), F.lit(0)).cast("long").alias("panel_orders"),
        "basket",
        (F.coalesce(F.col("panel_orders"), F.lit(0)) * F.col("basket")).alias("units"))


def flight_new_user_orders(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                           end=DEFAULT_END) -> DataFrame:
    """Flight orders and tickets per label, split into new and returning customers."""
    rows = attributed_sales(spark, data_dir, _window(start, end), ["flight"])
    per_flag = (rows.groupBy("label", F.col("new_user"))
                .agg(F.count_distinct("order_id").alias("orders"),
                     F.sum("units").alias("tickets")))
    per_label = rows.groupBy("label").agg(F.count_distinct("order_id").alias("label_orders"))
    return (per_flag.join(per_label, "label", "left")
            .select("label", "new_user", "orders", "tickets",
                    F.try_divide(F.col("orders").cast("double"),
                                 F.col("label_orders").cast("double")).alias("share")))


def paid_voucher_overlap(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                         end=DEFAULT_END) -> DataFrame:
    """Paid-search orders that also carry a voucher label, per hotel and flight."""
    lines = [p.name for p in PROFILES.values() if p.cohort is not None]
    attributed = attributed_sales(spark, data_dir, _window(start, end), lines)
    return line_totals(measures(attributed, ["vertical"])).select(
        "vertical", "cohort_orders", "overlap_orders",
        F.try_divide(F.col("overlap_orders").cast("double"),
                     F.col("cohort_orders").cast("double")).alias("overlap_share"))


def channel_tag_rule_audit(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                           end=DEFAULT_END) -> DataFrame:
    """Rows per (line, tag as is, has a code, label): how the rules treat each tag form."""
    rows = attributed_sales(spark, data_dir, _window(start, end))
    return (rows.groupBy("vertical", "tag", F.col("code").isNotNull().alias("has_code"), "label")
            .agg(F.count(F.lit(1)).alias("rows")))


def sales_channel_mix(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                      end=DEFAULT_END) -> DataFrame:
    """How each label splits across sales channels for hotel and flight, before the allow-list."""
    lines = [p.name for p in PROFILES.values() if p.sales_channels is not None]
    rows = attributed_sales(spark, data_dir, _window(start, end), lines, apply_allow_list=False)
    allowed = F.lit(False)
    for name in lines:
        allowed = F.when(F.col("vertical") == name,
                         F.coalesce(F.col("sales_channel").isin(list(PROFILES[name].sales_channels)),
                                    F.lit(False))).otherwise(allowed)
    return (rows.groupBy("vertical", "sales_channel", "label")
            .agg(F.count_distinct("order_id").alias("orders"), F.sum("units").alias("units"))
            .withColumn("allowed", allowed))


def voucher_usage(conformed: DataFrame) -> DataFrame:
    """Rows, distinct orders, units and raw discount per (line, lower-cased code)."""
    return (conformed.where(F.col("code").isNotNull())
            .groupBy("vertical", "code")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("order_id").alias("orders"),
                 F.sum("units").alias("units"),
                 F.sum(F.col("discount").cast("decimal(20,2)")).cast("double").alias("discount")))


def voucher_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which voucher codes drive cost: usage per line and code over all export rows."""
    return voucher_usage(read_exports(spark, data_dir))


def top_voucher_codes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` costliest voucher codes per line (ties by code)."""
    usage = voucher_usage(read_exports(spark, data_dir))
    ranked = top_k_per_group(
        usage, ["vertical"], [F.col("discount").desc_nulls_last(), F.col("code").asc()], k,
        spread_by="code")
    return ranked.select("vertical", F.col("rank").cast("int"), "code", "discount", "orders")


def export_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export: rows, distinct rows (every column, null equal to null) and repeats."""
    frames = []
    for profile in PROFILES.values():
        raw = read_table(spark, data_dir, profile.table)
        counts = (raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
                  .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                       F.count(F.lit(1)).alias("distinct_rows")))
        frames.append(counts.select(F.lit(profile.table).alias("export"),
                                    F.col("rows").cast("long"), "distinct_rows",
                                    (F.col("rows") - F.col("distinct_rows")).alias("repeated")))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def bookings_daily_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily units per line from the exports (every filter but the window), as forecast input."""
    rows = attributed_sales(spark, data_dir, None).where(F.col("day").isNotNull())
    return rows.groupBy("vertical", "day").agg(F.sum("units").alias("units"))


def voucher_prefix_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The train voucher dictionary reduced to one category per five-character prefix."""
    return voucher_prefix_lookup(read_voucher_codes(spark, data_dir))


def train_voucher_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct train voucher code with its dictionary tag and ticket count."""
    codes = (read_export(spark, data_dir, "train").where(F.col("code").isNotNull())
             .groupBy("code").agg(F.count(F.lit(1)).alias("tickets")))
    lookup = voucher_prefix_table(spark, data_dir)
    tagged = codes.join(lookup, F.substring(codes["code"], 1, 5) == lookup["prefix"], "left")
    return tagged.select("code", F.col("category").alias("tag"), "tickets")


def train_campaign_drilldown(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                             end=DEFAULT_END, label: str = "campaign",
                             output_path: str | None = None) -> DataFrame:
    """The train ticket rows behind one report row, sorted by day, for checking by hand.

    The rows are also written to ``output_path`` as one CSV file sorted by day.
    """
    rows = attributed_sales(spark, data_dir, _window(start, end), ["train"])
    picked = rows.where(F.col("label") == label).select(
        "order_id", "day", phone_suffix("phone").alias("phone"), "code", "tag",
        F.coalesce(F.col("discount"), F.lit(0.0)).alias("discount"), "units", "label")
    ordered = in_one_file(picked, "day")
    write_single_csv(ordered, output_path or job_folder(
        spark, "train-drilldown", data_dir, start, end, label))
    return ordered


def approx_channel_orders(spark: SparkSession, data_dir: str, lg_k: int = 12) -> DataFrame:
    """Approximate distinct orders per line, day and label (HLL sketch), exact units."""
    rows = attributed_sales(spark, data_dir, None).where(F.col("day").isNotNull())
    return (rows.groupBy("vertical", "day", "label")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_k)).alias("orders_approx"),
                 F.sum("units").alias("units")))


def approx_distinct_customers(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                              end=DEFAULT_END, lg_k: int = 12) -> DataFrame:
    """Approximate distinct customers (last ten phone characters) per line and label."""
    rows = attributed_sales(spark, data_dir, _window(start, end))
    phone = phone_suffix("phone")
    return (rows.groupBy("vertical", "label")
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(phone, lg_k)), F.lit(0))
                 .alias("customers_approx")))


def approx_basket_quantiles(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                            end=DEFAULT_END, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of units per order, per line and label."""
    orders = order_label_grain(attributed_sales(spark, data_dir, _window(start, end)),
                               ["vertical"]).where(F.col("order_id").isNotNull())
    q = F.percentile_approx("units", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (orders.groupBy("vertical", "label").agg(q.alias("q"))
            .select("vertical", "label", *[F.col("q")[i].alias(n)
                                           for i, n in enumerate(("p25", "p50", "p75", "p90"))]))


def approx_discount_quantiles(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                              end=DEFAULT_END, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the raw row discount per line and label."""
    rows = attributed_sales(spark, data_dir, _window(start, end)).where(
        F.col("discount").isNotNull() & F.col("code").isNotNull())
    q = F.percentile_approx("discount", [0.5, 0.9], accuracy)
    return (rows.groupBy("vertical", "label").agg(q.alias("q"))
            .select("vertical", "label", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def approx_top_voucher_codes(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The most-used voucher codes across all lines in one pass over the exports.

    Counts come from one partially aggregated group-by, so they are exact (well
    within the 0.1% of all coded rows the report promises); the ranking is a
    distributed top-k that keeps at most ``k`` rows per task.
    """
    counts = (read_exports(spark, data_dir).where(F.col("code").isNotNull())
              .groupBy("code").agg(F.count(F.lit(1)).alias("rows_approx")))
    top = counts.orderBy(F.col("rows_approx").desc(), F.col("code").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("rows_approx").desc(), F.col("code").asc()))
    return top.select(rank.cast("int").alias("rank"), "code", "rows_approx")
