"""The report variants agree with each other and obey the report's own laws."""

import math
from datetime import date

import pytest

from chanlens.plans import actuals, planning, sales

JUNE = (date(2023, 6, 1), date(2023, 6, 30))
JULY = (date(2023, 7, 1), date(2023, 7, 31))


def _by_key(rows, *extra):
    return {(*(r[e] for e in extra), r["vertical"], r["channel"]): r for r in rows}


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


@pytest.fixture(scope="module")
def july(spark, sf_small):
    return actuals.performance_report(spark, sf_small, *JULY).collect()


def test_report_shape_and_laws(july):
    assert len(july) == 103
    lines = {}
    for r in july:
        lines.setdefault(r["vertical"], []).append(r)
        for c in ("budget", "units", "cpo", "cpt", "order_share"):
            assert r[c] is None or math.isfinite(r[c]), (r["vertical"], r["channel"], c)
    assert list(lines) == ["hotel", "flight", "bus", "int_flight", "Inthotel", "train", "brand"]
    for name, rows in lines.items():
        total = [r for r in rows if r["channel"] == "total"][0]
        others = sum(r["budget"] for r in rows if r["channel"] != "total" and r["budget"] is not None)
        assert _same(total["budget"], others), name
        if name != "brand":
            assert total["order_share"] == 1.0 or total["orders"] == 0
    assert all(all(v is not None for v in r) for r in lines["train"])
    assert [r["channel"] for r in lines["train"]][-2:] == ["total", "offline"]


def test_monthly_blocks_equal_single_window_reports(spark, sf_small, july):
    monthly = actuals.monthly_channel_report(spark, sf_small, months=[JUNE[0], JULY[0]]).collect()
    assert len(monthly) == 2 * 103
    june = actuals.performance_report(spark, sf_small, *JUNE).collect()
    got = _by_key(monthly, "month")
    for month, rows in ((JULY[0], july), (JUNE[0], june)):
        for r in rows:
            m = got[(month, r["vertical"], r["channel"])]
            for c in ("budget", "orders", "units", "cpo", "cpt", "order_share"):
                assert _same(m[c], r[c]), (month, r["vertical"], r["channel"], c, m[c], r[c])


def test_change_report_compares_with_the_previous_window(spark, sf_small, july):
    june = _by_key(actuals.performance_report(spark, sf_small, date(2023, 5, 31),
                                              date(2023, 6, 30)).collect())
    now = _by_key(july)
    for r in actuals.channel_report_change(spark, sf_small, *JULY).collect():
        key = (r["vertical"], r["channel"])
        assert _same(r["budget_now"], now[key]["budget"])
        assert _same(r["budget_prev"], june[key]["budget"])
        assert r["orders_now"] == now[key]["orders"] and r["orders_prev"] == june[key]["orders"]
        if r["budget_now"] is None or r["budget_prev"] is None:
            assert r["budget_change"] is None


def test_dedup_line_and_classes(spark, sf_small, july):
    rows = actuals.with_dedup_line(spark.createDataFrame(july)).collect()
    assert len(rows) == 109
    for r in rows:
        if r["channel"] == "deduplicate":
            block = [x for x in july if x["vertical"] == r["vertical"]]
            total = [x["orders"] for x in block if x["channel"] == "total"][0]
            shown = sum(x["orders"] or 0 for x in block if x["channel"] != "total")
            assert r["orders"] == total - shown
    classes = {r["channel"]: r["class"] for r in actuals.channel_class(
        spark.createDataFrame(july)).collect()}
    assert classes["adwords"] == "performance" and classes["display"] == "non_performance"
    assert classes["total"] is None and classes["other"] is None


def test_paid_search_units_match_the_report(spark, sf_small, july):
    adwords = {r["vertical"]: r for r in july if r["channel"] == "adwords"}
    for r in sales.paid_search_units(spark, sf_small, *JULY).collect():
        assert r["panel_orders"] == adwords[r["vertical"]]["orders"]
        assert _same(r["units"], adwords[r["vertical"]]["units"])


def test_allocation_weights_add_up(spark, sf_small):
    rows = planning.allocate_forecast(spark, sf_small).collect()
    per_line = {}
    for r in rows:
        per_line[r["vertical"]] = per_line.get(r["vertical"], 0.0) + r["weight"]
    assert per_line and all(abs(w - 1.0) < 1e-9 for w in per_line.values())
    assert "brand" not in per_line
