"""Attribution rules: the truth table per product line, cohorts and rule-order properties."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chanlens.operators.attribution import attribute, cohort_expr, label_expr
from chanlens.profiles import PROFILES

SCHEMA = "tag string, code string, utm string, discount double"

# tag, code (already lower-cased), utm, discount -> hotel, flight, bus, int_flight, int_hotel
TRUTH = [
    ((None, None, "123", None), ("organic",) * 5),
    ((None, "x1", None, 10.0), ("other_voucher",) * 5),
    (("Loyalty", "x1", None, 10.0), ("loyalty",) * 4 + ("other_voucher",)),
    ((None, "slih9", None, 10.0), ("other_voucher",) * 4 + ("loyalty",)),
    (("campaign", None, None, 10.0), ("campaign", "campaign", "organic", "organic", "campaign")),
    (("campaign", "x1", None, 0.0), ("campaign",) * 4 + ("organic",)),
    (("campaign", "x1", None, None), ("campaign",) * 5),
    (("loyalty-campaign", "x1", None, 10.0),
     ("campaign", "campaign", "campaign", "loyalty", "campaign")),
    (("campaign-affiliate", "x1", None, 10.0),
     ("affiliate", "affiliate", "affiliate", "campaign", "affiliate")),
    (("journey-cross", "x1", None, 10.0), ("cross_sell", "crm", "crm", "crm", "crm")),
    (("guarantee", "x1", "123", 10.0), ("guarantee_adwords",) + ("other_voucher",) * 4),
    (("guarantee", "x1", "12ab", 10.0), ("guarantee_organic",) + ("other_voucher",) * 4),
    (("affiliate-guarantee", "x1", "123", 10.0), ("guarantee_affiliate",) + ("affiliate",) * 4),
    (("guarantee-affiliate", "x1", "123", 10.0), ("affiliate",) * 5),
]
LINES = ("hotel", "flight", "bus", "int_flight", "int_hotel")


@pytest.mark.parametrize("line", LINES)
def test_truth_table(spark, line):
    df = spark.createDataFrame([row for row, _ in TRUTH], SCHEMA)
    got = [r["label"] for r in df.select(label_expr(PROFILES[line].rules).alias("label"))
           .collect()]
    want = [labels[LINES.index(line)] for _, labels in TRUTH]
    assert got == want


def test_train_uses_the_ticket_rules(spark):
    # The dictionary supplies the tag; after that train behaves like international flight.
    df = spark.createDataFrame([row for row, _ in TRUTH], SCHEMA)
    train = df.select(label_expr(PROFILES["train"].rules).alias("l")).collect()
    intl = df.select(label_expr(PROFILES["int_flight"].rules).alias("l")).collect()
    assert train == intl


def test_hotel_cohort_ignores_the_label(spark):
    rows = [("guarantee-affiliate", "x1", "123", 10.0),   # labelled affiliate, still paid search
            ("affiliate-guarantee", "x1", "123", 10.0),   # excluded
            (None, None, "٣٤", None),                     # Arabic-Indic digits count
            (None, None, "²³", None),                     # superscripts do not
            (None, None, "10045\n", None),                # nor a trailing newline
            (None, None, "", None),
            ("Loyalty", "x1", "777", 10.0)]               # a code without guarantee
    df = spark.createDataFrame(rows, SCHEMA)
    got = [r["c"] for r in df.select(cohort_expr(PROFILES["hotel"]).alias("c")).collect()]
    assert got == [True, False, True, False, False, False, False]
    flight = [r["c"] for r in df.select(cohort_expr(PROFILES["flight"]).alias("c")).collect()]
    assert flight == [True, True, True, False, False, False, True]


def test_case_is_folded_for_ascii_only(spark):
    # The Kelvin sign lower-cases to 'k' in full Unicode folding; it must not make 'link'.
    df = spark.createDataFrame([("LINK-Journey", "x1", None, 1.0), ("LIN\u212a", "x1", None, 1.0),
                                ("JOURNEY", "x1", None, 1.0)], SCHEMA)
    rules = (("tag", "link", "link"), ("tag", "journey", "crm"))
    got = [r["l"] for r in df.select(label_expr(rules).alias("l")).collect()]
    assert got == ["link", "other_voucher", "crm"]


def _last_write_wins(tag, code, rules):
    """Sequential labelling as a spreadsheet author would: later writes overwrite."""
    label = "other_voucher" if code is not None else "organic"
    for kind, arg, value in reversed(rules):
        t = (tag or "").lower()
        if kind == "tag" and arg in t:
            label = value
        elif kind == "no_code" and code is None:
            label = value
    return label


WORDS = ["loyalty", "journey", "campaign", "affiliate", "cross", "misc", "Loyalty", "CAMPAIGN"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.lists(st.sampled_from(WORDS), min_size=1,
                                                         max_size=3).map("-".join)),
                          st.one_of(st.none(), st.just("x1"))), min_size=1, max_size=12))
def test_first_match_equals_last_write_wins(spark, rows):
    rules = PROFILES["bus"].rules
    df = spark.createDataFrame([(t, c, None, 1.0) for t, c in rows], SCHEMA)
    got = [r["l"] for r in df.select(label_expr(rules).alias("l")).collect()]
    assert got == [_last_write_wins(t, c, rules) for t, c in rows]


def test_attribute_adds_label_and_cohort(spark):
    df = spark.createDataFrame([("guarantee", None, "1", 5.0)], SCHEMA)
    out = attribute(df, PROFILES["hotel"]).first()
    assert out["label"] == "guarantee_adwords" and out["in_cohort"] is True
    assert attribute(df, PROFILES["bus"]).select(F.col("in_cohort")).first()[0] is False
