"""The hand-kept spend ledger: every cell is text; typing it sets unreadable rows aside.

Only the first four columns matter to the report: entry_date, action_in_channels,
product and cost_tt.  Blank dates or costs are dropped silently (empty sheet
rows); other unreadable dates or costs are rejects, kept for the sheet owners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlens.functions.text import is_blank, is_cost, iso_date, parse_cost
from chanlens.sources.tables import read_table

LEDGER_TABLE = "spend_ledger"
LEDGER_COLUMNS = ("entry_date", "action_in_channels", "product", "cost_tt", "vendor",
                  "invoice_ref", "note", "entered_by")
LEDGER_SCHEMA = {name: T.StringType() for name in LEDGER_COLUMNS[:4]}


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return leading_columns(read_table(spark, data_dir, LEDGER_TABLE, LEDGER_SCHEMA))


def leading_columns(ledger: DataFrame, n: int = 4) -> DataFrame:
    """The sheet's first ``n`` columns; people keep notes in those behind."""
    return ledger.select(*LEDGER_COLUMNS[:n])


def _checked(ledger: DataFrame) -> DataFrame:
    day = iso_date(F.col("entry_date"))
    return ledger.select(
        "entry_date", "action_in_channels", "product", "cost_tt",
        day.alias("day"),
        parse_cost(F.col("cost_tt")).alias("cost"),
        (is_blank(F.col("entry_date")) | is_blank(F.col("cost_tt"))).alias("blank"),
        day.isNull().alias("bad_date"),
        (~is_cost(F.col("cost_tt"))).alias("bad_cost"),
    )


def typed_ledger(ledger: DataFrame) -> DataFrame:
    """Ledger rows with an ISO day and a decimal cost: day, action, product, cost.

    Nothing is trimmed or re-cased except the cost text; repeated rows stay.
    """
    checked = _checked(ledger)
    return checked.where(~F.col("blank") & ~F.col("bad_date") & ~F.col("bad_cost")).select(
        "day",
        F.col("action_in_channels").alias("action"),
        "product",
        F.col("cost").cast("decimal(20,2)").alias("cost"),
    )


def ledger_rejects(ledger: DataFrame) -> DataFrame:
    """Non-blank ledger rows whose date or cost cannot be read, with the reason."""
    checked = _checked(ledger)
    failed = checked.where(~F.col("blank") & (F.col("bad_date") | F.col("bad_cost")))
    return failed.select(
        "entry_date", "action_in_channels", "product", "cost_tt",
        F.when(F.col("bad_date") & F.col("bad_cost"), "both")
         .when(F.col("bad_date"), "date").otherwise("cost").alias("reason"),
    )


def ledger_duplicates(ledger: DataFrame) -> DataFrame:
    """Distinct sheet rows (all eight columns as exact text) entered more than once."""
    return (ledger.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def in_days(df: DataFrame, start, end, column: str = "day") -> DataFrame:
    """Rows whose ``column`` day lies in ``start..end`` inclusive (None leaves a side open)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(column) <= F.lit(end))
    return df.where(cond)
