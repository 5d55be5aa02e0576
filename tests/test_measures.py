"""Order-grain measures: voucher cost per row or once per order, distinct totals, partitions."""

from pyspark.sql import functions as F

from chanlens.operators.measures import (
    block_measures, label_totals, line_totals, measures, order_label_grain,
)

SCHEMA = "vertical string, label string, order_id string, discount double, units double, " \
         "in_cohort boolean"

TICKETS = [
    ("train", "crm", "T1", 90.0, 1.5, False),
    ("train", "crm", "T1", 90.0, 1.0, False),
    ("train", "crm", "T1", 90.0, 1.0, False),
    ("train", "crm", "T2", 90.0, 1.0, False),
]


def test_ticket_grain_costs_and_units(spark):
    m = measures(spark.createDataFrame(TICKETS, SCHEMA), ["vertical"])
    row = label_totals(m).first()
    assert float(row["disc_once"]) == 180.0       # once per order
    assert float(row["disc_rows"]) == 360.0       # once per row
    assert row["orders"] == 2 and row["rows"] == 4 and row["units"] == 4.5


def test_two_amounts_in_one_order_both_count_once(spark):
    rows = [("int_flight", "crm", "A", 10.0, 1.0, False), ("int_flight", "crm", "A", 10.0, 1.0,
                                                           False),
            ("int_flight", "crm", "A", 30.0, 1.0, False), ("int_flight", "crm", "A", None, 1.0,
                                                           False),
            ("int_flight", "crm", None, 5.0, 1.0, False)]
    m = measures(spark.createDataFrame(rows, SCHEMA), ["vertical"])
    row = label_totals(m).first()
    assert float(row["disc_once"]) == 45.0 and row["orders"] == 1 and row["rows"] == 5


def test_line_total_recounts_orders_across_labels(spark):
    rows = [("bus", "crm", "A", None, 1.0, True), ("bus", "loyalty", "A", None, 2.0, False),
            ("bus", "organic", "B", None, 1.0, True), ("bus", "organic", None, None, 4.0, False)]
    m = measures(spark.createDataFrame(rows, SCHEMA), ["vertical"])
    labels = {r["label"]: r["orders"] for r in label_totals(m).collect()}
    assert labels == {"crm": 1, "loyalty": 1, "organic": 1}
    total = line_totals(m).first()
    assert (total["orders"], total["rows"], total["units"]) == (2, 4, 8.0)
    assert (total["cohort_orders"], total["overlap_orders"], total["cohort_units"]) == (2, 1, 2.0)


def test_results_do_not_depend_on_partitioning(spark):
    base = spark.range(2000).select(
        F.lit("bus").alias("vertical"),
        F.element_at(F.array(*[F.lit(x) for x in ("crm", "loyalty", "organic")]),
                     (F.col("id") % 3 + 1).cast("int")).alias("label"),
        (F.col("id") % 97).cast("string").alias("order_id"),
        ((F.col("id") % 5) * 10.0).alias("discount"), F.lit(1.0).alias("units"),
        (F.col("id") % 7 == 0).alias("in_cohort"))

    def summary(df):
        m = measures(df, ["vertical"])
        return (sorted(tuple(r) for r in label_totals(m).collect()),
                tuple(line_totals(m).first()))

    assert summary(base.repartition(1)) == summary(base.repartition(13, "discount"))


def test_block_row_folds_labels_into_a_map(spark):
    m = measures(spark.createDataFrame(TICKETS, SCHEMA), ["vertical"])
    block = block_measures(m, ["vertical"]).first()
    assert block["line_orders"] == 2 and block["line_units"] == 4.5
    assert block["labels"]["crm"]["orders"] == 2


def test_orders_are_dealt_out_over_all_tasks_of_the_session(spark):
    """One task for all small partitions would hold more orders the larger the exports are."""
    rows = spark.range(2000).select(
        F.lit("bus").alias("vertical"), F.lit("crm").alias("label"),
        F.col("id").cast("string").alias("order_id"), F.lit(10.0).alias("discount"),
        F.lit(1.0).alias("units"), F.lit(False).alias("in_cohort"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sizes = [r["count"] for r in order_label_grain(rows, ["vertical"])
             .groupBy(F.spark_partition_id().alias("part")).count().collect()]
    assert sum(sizes) == 2000 and len(sizes) == tasks and max(sizes) < 2 * 2000 / tasks


def test_rows_without_an_order_count_each_amount_once_wherever_they_are_read(spark):
    rows = spark.range(0, 3000, 1, 6).select(
        F.lit("int_flight").alias("vertical"), F.lit("crm").alias("label"),
        F.lit(None).cast("string").alias("order_id"),
        F.when(F.col("id") % 2 == 0, (F.col("id") % 3 + 1) * 10.0).alias("discount"),
        F.lit(1.0).alias("units"), F.lit(True).alias("in_cohort"))
    m = measures(rows, ["vertical"])
    for row in (label_totals(m).first(), line_totals(m).first()):
        assert (row["orders"], row["rows"], row["units"]) == (0, 3000, 3000.0)
        assert (float(row["disc_once"]), float(row["disc_rows"])) == (60.0, 30000.0)
        assert row["cohort_units"] == 3000.0
    assert line_totals(m).first()["cohort_orders"] == 0
