"""Ledger typing, rejects and copies; text helpers and safe ratios."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from chanlens.functions.ratios import safe_ratio
from chanlens.functions.text import iso_date, local_time, parse_cost, phone_suffix, text_day
from chanlens.sources.ledger import ledger_duplicates, ledger_rejects, typed_ledger

LEDGER = [
    ("2023-07-01", "Search", "Bus", "1,234,500"),
    ("2023-07-02", "Search", "Bus", " 2,700 "),
    ("2023-07-03", "Search", "Bus", ".50"),
    ("2023-07-04", "Search", "Bus", "3396800"),
    ("2023-07-05", "Search", "Bus", ""),            # blank cost: dropped silently
    ("", "Search", "Bus", "100"),                    # blank date: dropped silently
    ("2023/07/06", "Search", "Bus", "100"),          # not ISO: a date reject
    ("2023-07-07", "Search", "Bus", "n/a"),          # a cost reject
    ("2023/07/08", "Search", "Bus", "n/a"),          # both fail
    ("2023-02-30", "Search", "Bus", "5"),            # impossible day
    ("2023-07-09", "Search ", "Bus ", "7"),          # texts kept as they are
]
SCHEMA = "entry_date string, action_in_channels string, product string, cost_tt string"


def test_typed_ledger_keeps_readable_rows(spark):
    df = spark.createDataFrame(LEDGER, SCHEMA)
    rows = [tuple(r) for r in typed_ledger(df).orderBy("day").collect()]
    assert rows == [
        (date(2023, 7, 1), "Search", "Bus", Decimal("1234500.00")),
        (date(2023, 7, 2), "Search", "Bus", Decimal("2700.00")),
        (date(2023, 7, 3), "Search", "Bus", Decimal("0.50")),
        (date(2023, 7, 4), "Search", "Bus", Decimal("3396800.00")),
        (date(2023, 7, 9), "Search ", "Bus ", Decimal("7.00")),
    ]


def test_rejects_carry_the_reason(spark):
    df = spark.createDataFrame(LEDGER, SCHEMA)
    got = sorted((r["entry_date"], r["cost_tt"], r["reason"])
                 for r in ledger_rejects(df).collect())
    assert got == [("2023-02-30", "5", "date"), ("2023-07-07", "n/a", "cost"),
                   ("2023/07/06", "100", "date"), ("2023/07/08", "n/a", "both")]


def test_duplicates_compare_all_columns(spark):
    cols = ["entry_date", "action_in_channels", "product", "cost_tt", "vendor", "invoice_ref",
            "note", "entered_by"]
    rows = [("a",) * 8, ("a",) * 8, ("a",) * 7 + ("b",), ("c",) * 8, ("c",) * 8, ("c",) * 8]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    got = sorted((r["entry_date"], r["copies"]) for r in ledger_duplicates(df).collect())
    assert got == [("a", 2), ("c", 3)]


def test_text_helpers(spark):
    df = spark.createDataFrame(
        [("2023-03-01T13:40:50.000+03:30", "09121234567"), ("2023-03-01 03:46:50", "12345"),
         ("", None), ("garbage", "+989121234567")], "t string, phone string")
    out = df.select(local_time("t").alias("ts"), text_day("t").alias("d"),
                    phone_suffix("phone").alias("p")).collect()
    assert [r["ts"] for r in out] == [datetime(2023, 3, 1, 13, 40, 50),
                                      datetime(2023, 3, 1, 3, 46, 50), None, None]
    assert [r["d"] for r in out] == [date(2023, 3, 1), date(2023, 3, 1), None, None]
    assert [r["p"] for r in out] == ["9121234567", "12345", None, "9121234567"]
    more = spark.createDataFrame([("2023-07-01",), ("2023-7-1",), (" 2023-07-01",)], "x string")
    assert [r[0] for r in more.select(iso_date("x")).collect()] == [date(2023, 7, 1), None, None]
    costs = spark.createDataFrame([("1,000",), ("1e5",), ("-3",), ("",)], "x string")
    assert [r[0] for r in costs.select(parse_cost("x")).collect()] == [
        Decimal("1000.00"), None, Decimal("-3.00"), None]


def test_safe_ratio(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (3.0, 2.0)], "n double, d double")
    out = df.select(safe_ratio(F.col("n"), F.col("d")).alias("a"),
                    safe_ratio(F.col("n"), F.col("d"), 0).alias("b")).collect()
    assert [tuple(r) for r in out] == [(None, 0.0), (None, None), (1.5, 1.5)]
