"""The actuals job and its per-line blocks.

``performance_report`` is the whole job: every product line's channel report
plus the brand block for one window.  The per-line reports, the monthly and
period-over-period variants and the report extras all run the same plan
(``channel_report``) with other lines or periods.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlens.operators.attribution import attributed_sales
from chanlens.operators.report import assemble_report, layout_frame, ordered_report
from chanlens.operators.spend import panel_by_period, spend_by_period
from chanlens.profiles import (
    DEFAULT_END, DEFAULT_START, NON_PERFORMANCE_CHANNELS, PERFORMANCE_CHANNELS, VERTICALS,
    Period, as_date, month_periods, single_period,
)
from chanlens.session import job_folder
from chanlens.sources.ledger import ledger_rejects, read_ledger, typed_ledger
from chanlens.sources.lookups import read_channel_map, read_panel_orders
from chanlens.sources.sinks import write_single_csv, write_table

# The months that the sales exports cover.
SALES_MONTHS = tuple(date(2023, month, 1) for month in range(3, 9))


def channel_report(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[Period],
    lines: Sequence[str] = VERTICALS,
    include_brand: bool = True,
    extra_filters: dict[str, Column] | None = None,
) -> DataFrame:
    """Report rows for ``lines`` (and the brand block) in every period.

    Columns: period, vertical_pos, channel_pos and the report columns.
    """
    attributed = (attributed_sales(spark, data_dir, periods, lines,
                                   extra_filters=extra_filters) if lines else None)
    typed = typed_ledger(read_ledger(spark, data_dir))
    spend = spend_by_period(typed, read_channel_map(spark, data_dir), periods)
    panel = panel_by_period(read_panel_orders(spark, data_dir), periods)
    layout = layout_frame(spark, lines, include_brand, periods)
    return assemble_report(layout, attributed, spend, panel, periods)


def _window(start, end) -> list[Period]:
    return single_period(as_date(start), as_date(end))


def performance_report(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                       end=DEFAULT_END, output_path: str | None = None) -> DataFrame:
    """Budget, orders, units, CPO, CPT and order share per line and channel, plus brand.

    103 rows for the six lines and the brand block.  The report is written to
    ``output_path`` as one CSV file with a header (null cells blank) and read from
    there; ledger rows that cannot be read go beside it, to a table whose name adds
    ``-rejects``.  A rerun for the same window replaces both.
    """
    path = (output_path or job_folder(spark, "performance-report", data_dir, as_date(start),
                                      as_date(end))).rstrip("/")
    report = report_rows(spark, data_dir, start, end)
    write_single_csv(report, path)
    write_table(ledger_rejects(read_ledger(spark, data_dir)), f"{path}-rejects")
    return spark.read.schema(report.schema).option("header", True).csv(path)


def report_rows(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END
                ) -> DataFrame:
    """The rows of the performance report in order, without writing them."""
    return ordered_report(channel_report(spark, data_dir, _window(start, end)))


def _line_report(spark, data_dir, line, start, end, extra_filters=None) -> DataFrame:
    rows = channel_report(spark, data_dir, _window(start, end), [line], include_brand=False,
                          extra_filters=extra_filters)
    return ordered_report(rows)


def hotel_channel_report(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                         end=DEFAULT_END) -> DataFrame:
    """Fifteen-row domestic hotel report over a window."""
    return _line_report(spark, data_dir, "hotel", start, end)


def flight_channel_report(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                          end=DEFAULT_END) -> DataFrame:
    """Fifteen-row domestic flight report over a window."""
    return _line_report(spark, data_dir, "flight", start, end)


def bus_channel_report(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                       end=DEFAULT_END) -> DataFrame:
    """Fifteen-row bus report: the whole export against windowed spend."""
    return _line_report(spark, data_dir, "bus", start, end)


def int_flight_channel_report(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                              end=DEFAULT_END) -> DataFrame:
    """Fifteen-row international flight report at ticket grain."""
    return _line_report(spark, data_dir, "int_flight", start, end)


def int_hotel_channel_report(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                             end=DEFAULT_END) -> DataFrame:
    """Fifteen-row international hotel report: the whole export against windowed spend."""
    return _line_report(spark, data_dir, "int_hotel", start, end)


def int_hotel_report_fulfilled(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                               end=DEFAULT_END) -> DataFrame:
    """International hotel report over fulfilled bookings only (false and null dropped)."""
    fulfilled = {"int_hotel": F.coalesce(F.col("fulfilled"), F.lit(False))}
    return _line_report(spark, data_dir, "int_hotel", start, end, fulfilled)


def train_channel_report(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                         end=DEFAULT_END) -> DataFrame:
    """Fourteen-row train report, tags from the voucher dictionary, gaps filled with 0."""
    return _line_report(spark, data_dir, "train", start, end)


def brand_budget_report(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                        end=DEFAULT_END) -> DataFrame:
    """Brand block: windowed brand spend for non-performance channels and the total."""
    rows = channel_report(spark, data_dir, _window(start, end), [], include_brand=True)
    return ordered_report(rows)


def monthly_channel_report(spark: SparkSession, data_dir: str,
                           months: Sequence[date] = SALES_MONTHS) -> DataFrame:
    """The performance report for every one of ``months``, one block per month.

    All months come out of one scan and one aggregation: windowed lines tag
    each row with its month; unwindowed lines are aggregated once and their
    measures apply to every month.
    """
    periods = [month_periods(as_date(m), as_date(m))[0] for m in months]
    rows = channel_report(spark, data_dir, periods)
    return ordered_report(rows, with_period=True).withColumnRenamed("period", "month")


def channel_report_change(spark: SparkSession, data_dir: str, start=date(2023, 7, 1),
                          end=date(2023, 7, 31)) -> DataFrame:
    """Change of budget, orders and CPO against the previous window of equal length."""
    start, end = as_date(start), as_date(end)
    days = (end - start).days + 1
    prev_end = start - timedelta(days=1)
    prev_start = prev_end - timedelta(days=days - 1)
    periods = [Period(start, start, end), Period(prev_start, prev_start, prev_end)]
    rows = channel_report(spark, data_dir, periods)
    now = rows.where(F.col("period") == F.lit(start)).select(
        "vertical_pos", "channel_pos", "vertical", "channel",
        F.col("budget").alias("budget_now"), F.col("orders").alias("orders_now"),
        F.col("cpo").alias("cpo_now"))
    prev = rows.where(F.col("period") == F.lit(prev_start)).select(
        "vertical", "channel", F.col("budget").alias("budget_prev"),
        F.col("orders").alias("orders_prev"), F.col("cpo").alias("cpo_prev"))
    joined = now.join(prev, ["vertical", "channel"], "left")
    return joined.orderBy("vertical_pos", "channel_pos").select(
        "vertical", "channel", "budget_now", "budget_prev",
        (F.col("budget_now") - F.col("budget_prev")).alias("budget_change"),
        "orders_now", "orders_prev",
        (F.col("orders_now") - F.col("orders_prev")).alias("orders_change"),
        "cpo_now", "cpo_prev")


def channel_class(report: DataFrame) -> DataFrame:
    """Add ``class``: performance, non_performance, or null for other and total."""
    ch = F.col("channel")
    cls = (F.when(ch.isin(list(PERFORMANCE_CHANNELS)), "performance")
           .when(ch.isin(list(NON_PERFORMANCE_CHANNELS)), "non_performance"))
    return report.withColumn("class", cls)


def performance_report_with_class(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                                  end=DEFAULT_END) -> DataFrame:
    """Every report row marked performance or non-performance for the plan sheet."""
    return channel_class(report_rows(spark, data_dir, start, end))


def with_dedup_line(report: DataFrame) -> DataFrame:
    """Add one ``deduplicate`` row per sales line so the orders column adds up.

    Its orders are the total row's orders minus the displayed non-total rows'
    orders (negative when panel and voucher orders overlap); budget 0.
    """
    sales = report.where(F.col("vertical") != "brand")
    adjust = (sales.groupBy("vertical")
              .agg((F.sum(F.when(F.col("channel") == "total", F.col("orders")))
                    - F.coalesce(F.sum(F.when(F.col("channel") != "total", F.col("orders"))),
                                 F.lit(0))).alias("orders"))
              .select("vertical", F.lit("deduplicate").alias("channel"),
                      F.lit(0.0).alias("budget"), F.col("orders").cast("long"),
                      *[F.lit(None).cast("double").alias(c)
                        for c in ("units", "cpo", "cpt", "order_share")]))
    return report.unionByName(adjust)


def report_with_dedup_line(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                           end=DEFAULT_END) -> DataFrame:
    """Performance report plus the per-line deduplication row (109 rows)."""
    return with_dedup_line(report_rows(spark, data_dir, start, end))


