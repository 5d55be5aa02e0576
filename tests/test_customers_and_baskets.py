"""New-customer flagging and the daily paid-search basket, against brute-force versions."""

from __future__ import annotations

from datetime import date

import pandas as pd
from pyspark.sql import functions as F

from chanlens.operators.attribution import attributed_sales
from chanlens.plans.customers import (
    customer_key, first_seen, new_customer_orders, voucher_cost_per_new_customer,
)
from chanlens.plans.sales import daily_cohort_basket
from chanlens.sources.lookups import read_panel_orders

ROWS_SCHEMA = ("vertical string, label string, order_id string, day date, phone string, "
               "new_user boolean")

# Phone numbers below are made up for the test.
HISTORY = [
    ("hotel", "crm", "H0", date(2023, 6, 3), "09120000001", None),     # seen before July
    ("hotel", "crm", "H1", date(2023, 7, 2), "9120000001", None),      # same customer, no 0
    ("hotel", "crm", "H2", date(2023, 7, 5), "+989120000002", None),   # first seen in July
    ("hotel", "organic", "H2", date(2023, 7, 5), "09120000002", None), # same order, 2nd label
    ("hotel", "organic", "H3", date(2023, 7, 9), "   ", None),         # blank phone: unknown
    ("hotel", "organic", "H4", date(2023, 7, 9), None, None),          # no phone: unknown
    ("hotel", "organic", None, date(2023, 7, 9), "09120000009", None), # no order id: dropped
    ("flight", "crm", "F1", date(2023, 7, 3), "09120000003", True),    # export flag wins
    ("flight", "crm", "F2", date(2023, 7, 4), "09120000004", False),
    ("flight", "crm", "F0", date(2023, 5, 4), "09120000004", False),
]


def test_customer_key_joins_number_forms(spark):
    df = spark.createDataFrame([("09120000001",), ("+989120000001",), (" ",), (None,), ("123",)],
                               "phone string")
    keys = [r[0] for r in df.select(customer_key()).collect()]
    assert keys == ["9120000001", "9120000001", None, None, "123"]


def test_new_customer_flags_match_brute_force(spark):
    history = spark.createDataFrame(HISTORY, ROWS_SCHEMA).withColumn("customer", customer_key())
    window = history.where(F.col("day") >= F.lit(date(2023, 7, 1)))
    got = {(r["vertical"], r["label"], r["order_id"], r["customer"]): r["is_new"]
           for r in new_customer_orders(window, first_seen(history), date(2023, 7, 1)).collect()}

    pdf = history.toPandas()
    first = (pdf[pdf["customer"].notna()].groupby(["vertical", "customer"])["day"].min())
    expected = {}
    for _, r in pdf[pdf["order_id"].notna()].iterrows():
        if r["day"] < date(2023, 7, 1):
            continue
        if r["new_user"] is not None and not pd.isna(r["new_user"]):
            flag = bool(r["new_user"])
        elif r["customer"] is None or pd.isna(r["customer"]):
            flag = None
        else:
            flag = bool(first[(r["vertical"], r["customer"])] >= date(2023, 7, 1))
        customer = None if pd.isna(r["customer"]) else r["customer"]
        expected[(r["vertical"], r["label"], r["order_id"], customer)] = flag
    assert got == expected
    assert got[("hotel", "crm", "H1", "9120000001")] is False
    assert got[("hotel", "crm", "H2", "9120000002")] is True
    assert got[("hotel", "organic", "H3", None)] is None
    assert got[("flight", "crm", "F1", "9120000003")] is True


def test_new_customer_report_adds_up(spark, sf_small):
    out = voucher_cost_per_new_customer(spark, sf_small).toPandas()
    assert not out.duplicated(["vertical", "label"]).any()
    assert (out["known_orders"] <= out["orders"]).all()
    known = out[out["known_orders"] > 0]
    assert (known["new_orders"] <= known["known_orders"]).all()
    assert (known["new_customers"] <= known["new_orders"]).all()
    # The bus export has no phone column, so its newness is never known.
    assert out.loc[out["vertical"] == "bus", "new_orders"].isna().all()


def test_daily_cohort_basket_matches_brute_force(spark, sf_small):
    got = daily_cohort_basket(spark, sf_small).toPandas()
    rows = (attributed_sales(spark, sf_small, None, ["hotel", "flight"])
            .where(F.col("day").isNotNull())
            .select("vertical", "day", "order_id", "units", "in_cohort").toPandas())
    panel = (read_panel_orders(spark, sf_small).where(F.col("vertical").isin("hotel", "flight"))
             .toPandas().dropna(subset=["day"]))
    panel = panel.groupby(["vertical", "day"], as_index=False)["conversions"].sum()
    keys = set(map(tuple, rows[["vertical", "day"]].values)) | set(
        map(tuple, panel[["vertical", "day"]].values))
    assert len(got) == len(keys)
    by_key = got.set_index(["vertical", "day"])
    for (vertical, day), grp in rows.groupby(["vertical", "day"]):
        r = by_key.loc[(vertical, day)]
        cohort = grp[grp["in_cohort"]]
        assert r["orders"] == grp["order_id"].dropna().nunique()
        assert abs(r["units"] - grp["units"].sum()) < 1e-9
        assert r["cohort_orders"] == cohort["order_id"].dropna().nunique()
        assert abs(r["cohort_units"] - cohort["units"].sum()) < 1e-9
    for _, p in panel.iterrows():
        r = by_key.loc[(p["vertical"], p["day"])]
        assert r["panel_orders"] == p["conversions"]
        if r["cohort_orders"] > 0:
            expected = p["conversions"] * r["cohort_units"] / r["cohort_orders"]
            assert abs(r["paid_search_units"] - expected) < 1e-6


def test_report_cost_per_new_customer_rows_agree(spark, sf_small):
    from chanlens.plans.customers import report_cost_per_new_customer
    from chanlens.profiles import CHANNEL_LABEL, PROFILES

    report = report_cost_per_new_customer(spark, sf_small).toPandas()
    per_label = voucher_cost_per_new_customer(spark, sf_small).toPandas()
    key_of = {p.label: p.name for p in PROFILES.values()}
    labelled = per_label.set_index(["vertical", "label"])
    for _, r in report.iterrows():
        key = key_of[r["vertical"]]
        if r["channel"] in CHANNEL_LABEL and (key, CHANNEL_LABEL[r["channel"]]) in labelled.index:
            expected = labelled.loc[(key, CHANNEL_LABEL[r["channel"]]), "new_customers"]
            assert (pd.isna(expected) and pd.isna(r["new_customers"])) or \
                expected == r["new_customers"]
        elif r["channel"] == "total":
            line = per_label[per_label["vertical"] == key]["new_customers"].dropna()
            if len(line):
                # Each customer counts once over all labels of the line.
                assert line.max() <= r["new_customers"] <= line.sum()
        else:
            assert pd.isna(r["new_customers"])
    assert list(report.columns) == ["vertical", "channel", "budget", "orders", "new_customers",
                                    "cost_per_new_customer"]


def test_retention_matches_brute_force(spark):
    from chanlens.plans.customers import retention_counts

    schema = "vertical string, label string, day date, customer string"
    rows = [  # customers are made-up ids for the test
        ("hotel", "crm", date(2023, 6, 20), "a"),       # seen before the window: not new
        ("hotel", "crm", date(2023, 7, 3), "a"),
        ("hotel", "crm", date(2023, 7, 4), "b"),        # new, returns in the next window
        ("hotel", "crm", date(2023, 8, 2), "b"),
        ("hotel", "organic", date(2023, 7, 9), "b"),     # same customer, second label
        ("hotel", "organic", date(2023, 7, 10), "c"),   # new, returns too late
        ("hotel", "organic", date(2023, 9, 1), "c"),
        ("hotel", "organic", date(2023, 7, 11), None),  # no customer: not counted
        ("hotel", "organic", date(2023, 7, 12), "d"),   # new, returns on the last next day
        ("hotel", "organic", date(2023, 8, 31), "d"),
        ("flight", "crm", date(2023, 7, 31), "b"),      # another line: its own customer
    ]
    history = spark.createDataFrame(rows, schema)
    window = history.where(F.col("day").between(F.lit(date(2023, 7, 1)),
                                                F.lit(date(2023, 7, 31))))
    got = {(r["vertical"], r["label"]): (r["new_customers"], r["returning"])
           for r in retention_counts(window, history, date(2023, 7, 1), date(2023, 7, 31))
           .collect()}

    pdf = history.toPandas().dropna(subset=["customer"])
    first = pdf.groupby(["vertical", "customer"])["day"].min()
    later = pdf[(pdf["day"] >= date(2023, 8, 1)) & (pdf["day"] <= date(2023, 8, 31))]
    back = set(map(tuple, later[["vertical", "customer"]].values))
    in_window = pdf[(pdf["day"] >= date(2023, 7, 1)) & (pdf["day"] <= date(2023, 7, 31))]
    new = in_window[[first[(v, c)] >= date(2023, 7, 1)
                     for v, c in zip(in_window["vertical"], in_window["customer"])]]
    expected = {}
    for (vertical, label), grp in new.groupby(["vertical", "label"]):
        cs = set(grp["customer"])
        expected[(vertical, label)] = (len(cs), sum((vertical, c) in back for c in cs))
    for vertical, grp in new.groupby("vertical"):
        cs = set(grp["customer"])
        expected[(vertical, "total")] = (len(cs), sum((vertical, c) in back for c in cs))
    assert got == expected
    assert got[("hotel", "total")] == (3, 2)


def test_new_customer_counts_with_a_hot_customer(spark):
    from chanlens.plans.customers import count_new_customers

    # Made-up ids: customer "hot" holds a third of the orders, as one shared
    # placeholder number might.
    n = 3000
    base = spark.range(n).select(
        F.lit("hotel").alias("vertical"),
        F.when(F.col("id") % 3 == 0, "crm").otherwise("organic").alias("label"),
        F.concat(F.lit("o"), (F.col("id") % 1500).cast("string")).alias("order_id"),
        F.when(F.col("id") < n // 3, F.lit("hot"))
         .otherwise(F.concat(F.lit("c"), (F.col("id") % 700).cast("string"))).alias("customer"),
        F.when(F.col("id") % 7 == 0, F.lit(None).cast("boolean"))
         .otherwise(F.col("id") % 2 == 0).alias("is_new"))
    pdf = base.toPandas()
    expected = {}
    for label, grp in list(pdf.groupby("label")) + [("total", pdf)]:
        orders = grp.groupby("order_id")["is_new"]
        known = orders.apply(lambda s: s.notna().any())
        new = orders.apply(lambda s: s.eq(True).any())
        customers = grp[grp["is_new"].eq(True)]["customer"].nunique()
        expected[label] = (len(known), int(known.sum()), int(new.sum()), customers)
    for partitions in ("3", "64"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        got = {r["label"]: (r["orders"], r["known_orders"], r["new_orders"], r["new_customers"])
               for r in count_new_customers(base.repartition(int(partitions)), True).collect()}
        assert got == expected
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_orders_without_a_customer_do_not_all_meet_in_one_task(spark):
    orders = spark.range(2000).selectExpr(
        "'bus' as vertical", "'crm' as label", "cast(id as string) as order_id",
        "if(id < 0, 'x', null) as customer", "cast(null as boolean) as new_user")
    seen = spark.createDataFrame([("bus", "9121234567", date(2023, 3, 1))],
                                 "vertical string, customer string, first_day date")
    found = new_customer_orders(orders, seen, date(2023, 7, 1))
    sizes = [r["count"] for r in found.where("is_new is null")
             .groupBy(F.spark_partition_id().alias("part")).count().collect()]
    assert sum(sizes) == 2000 and max(sizes) < 1000
