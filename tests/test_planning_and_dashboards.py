"""Planning, forecast, drill-down and approximate jobs against hand-worked and exact results."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from chanlens.plans import actuals, forecast, planning, sales, spend
from tests.conftest import write_table

WEEK = [3.0, -1.0, 4.0, -2.0, 0.0, -5.0, 1.0]
FIRST = date(2023, 5, 1)
DAYS = 84


def line(day: int) -> float:
    """A steady climb with a weekly pattern, which a forecast continues exactly."""
    return 200 + 2.0 * day + WEEK[day % 7]


@pytest.fixture(scope="module")
def series_folder(tmp_path_factory) -> str:
    """``hotel/all`` follows the line; ``bus/all`` lies 10 above it in its last two weeks."""
    folder = tmp_path_factory.mktemp("series")
    days = [FIRST + timedelta(d) for d in range(DAYS)]
    raised = [line(d) + 10 * (d >= DAYS - 14) for d in range(DAYS)]
    write_table(folder, "daily_units", {
        "series": (pa.string(), ["hotel/all"] * DAYS + ["bus/all"] * DAYS),
        "day": (pa.date32(), days * 2),
        "units": (pa.float64(), [line(d) for d in range(DAYS)] + raised)})
    return str(folder)


def test_timeline_holds_history_and_its_continuation(spark, series_folder):
    rows = forecast.actual_vs_forecast(spark, series_folder, h=9).where("series = 'hotel/all'").collect()
    got = {(r["day"], r["kind"]): r["units"] for r in rows}
    assert len(got) == len(rows) == DAYS + 9
    for d in range(DAYS + 9):
        kind = "actual" if d < DAYS else "forecast"
        assert got[FIRST + timedelta(d), kind] == pytest.approx(line(d), abs=1e-3)


def test_backtest_measures_a_known_error(spark, series_folder):
    got = {r["series"]: r for r in forecast.forecast_backtest(spark, series_folder).collect()}
    assert got["hotel/all"]["mae"] == pytest.approx(0, abs=1e-3)
    raised = got["bus/all"]
    assert raised["mae"] == pytest.approx(10, abs=1e-3)
    assert raised["bias"] == pytest.approx(-10, abs=1e-3)
    share = np.mean([10 / (line(d) + 10) for d in range(DAYS - 14, DAYS)])
    assert raised["mape"] == pytest.approx(share, abs=1e-5)


def test_many_series_job_writes_both_tables_and_replaces_them(spark, series_folder, tmp_path):
    for _ in range(2):
        summary = forecast.forecast_many_series(spark, series_folder, start=date(2023, 7, 1), h=7,
                                                output_dir=str(tmp_path / "out"))
        first = (date(2023, 7, 1) - FIRST).days
        row = summary.where("series = 'hotel/all'").head()
        assert row["actual_to_date"] == pytest.approx(sum(line(d) for d in range(first, DAYS)))
        assert row["projected"] == pytest.approx(sum(line(d) for d in range(first, DAYS + 7)), abs=0.01)
        timeline = spark.read.parquet(str(tmp_path / "out" / "timeline"))
        assert timeline.count() == 2 * (DAYS + 7)


def test_bookings_forecast_adds_up(spark, sf_small):
    daily = sales.bookings_daily_units(spark, sf_small).toPandas()
    to_date = daily[daily["day"] >= date(2023, 7, 1)].groupby("vertical")["units"].sum()
    rows = forecast.bookings_forecast(spark, sf_small).collect()
    assert {r["series"] for r in rows} == set(daily["vertical"])
    for r in rows:
        assert r["actual_to_date"] == pytest.approx(to_date[r["series"]])
        if r["status"] == "ok":
            whole = math.trunc if r["series"] == "flight" else float
            assert r["projected"] == pytest.approx(whole(r["actual_to_date"]) + whole(r["forecast_sum"]))
        else:
            assert r["projected"] is None


def test_pacing_sets_spend_to_date_against_the_plan(spark, tmp_path):
    ledger = [("2023-07-01", "ads", "Bus", "1,000"), ("2023-07-20", "ads", "Bus", "500"),
              ("2023-07-21", "ads", "Bus", "9"), ("2023-06-30", "ads", "Bus", "9"),
              ("2023-07-05", "texts", "Train", "7"), ("2023-07-05", "ads", "Elsewhere", "7")]
    names = ["entry_date", "action_in_channels", "product", "cost_tt"]
    write_table(tmp_path, "spend_ledger", {n: (pa.string(), list(c)) for n, c in zip(names, zip(*ledger))})
    write_table(tmp_path, "channel_map", {"action_in_channels": (pa.string(), ["ads", "texts"]),
                                          "channel_type": (pa.string(), ["adwords", "sms"])})
    plan = [("bus", "adwords", 7, 30_000.0), ("bus", "adwords", 8, 1.0), ("bus", "seo", 7, 0.0),
            ("hotel", "seo", 7, 50.0), ("hotel", "pr", 7, None)]
    vertical, channel, month, budget = zip(*plan)
    write_table(tmp_path, "sales_plan", {
        "vertical": (pa.string(), list(vertical)), "channel": (pa.string(), list(channel)),
        "month": (pa.date32(), [date(2023, m, 1) for m in month]), "budget": (pa.float64(), list(budget)),
        "orders": (pa.int64(), [1] * len(plan)), "units": (pa.float64(), [1.0] * len(plan))})
    got = {tuple(r) for r in spend.budget_pacing(spark, str(tmp_path)).collect()}
    assert got == {("bus", "adwords", 30_000.0, 15_000.0, 0.5), ("bus", "seo", 0.0, 0.0, None),
                   ("hotel", "seo", 50.0, 0.0, 0.0), ("hotel", "pr", None, 0.0, None),
                   ("train", "sms", None, 70.0, None)}


def test_tracker_matches_plan_report_and_forecast_by_line_and_channel(spark, sf_small):
    keys = ["vertical", "channel"]
    plan = pd.read_parquet(f"{sf_small}/sales_plan.parquet")
    plan = plan[pd.to_datetime(plan["month"]) == "2023-07-01"].replace({"vertical": {"int_hotel": "Inthotel"}})
    report = actuals.performance_report(spark, sf_small).toPandas()
    report = report[report["channel"] != "total"]
    split = planning.allocate_forecast(spark, sf_small).toPandas()
    got = planning.plan_actual_forecast(spark, sf_small).toPandas().set_index(keys)
    sides = [(plan, "plan_{}", ["budget", "orders", "units"]),
             (report, "actual_{}", ["budget", "orders", "units"]), (split, "forecast_units", ["allocated"])]
    assert got.index.is_unique
    assert set(got.index) == set().union(*(set(map(tuple, side[keys].values)) for side, _, _ in sides))
    for side, name, columns in sides:
        side = side.set_index(keys).reindex(got.index)
        for column in columns:
            np.testing.assert_allclose(got[name.format(column)].astype(float), side[column].astype(float))


def test_drill_down_lists_the_rows_of_one_label_by_day(spark, tmp_path):
    # Made-up tickets: two seats of one order, one outside the window, and other labels.
    tickets = [("B", "2023-07-09 10:00:00", "SALE1x", 5.0, 0.5, "0912000000001"),
               ("A", "2023-07-02 10:00:00", "sale1y", None, None, "123"),
               ("A", "2023-07-02 10:00:00", "sale1y", None, None, "123"),
               ("C", "2023-08-02 10:00:00", "sale1y", 1.0, 0.0, None),
               ("D", "2023-07-03 10:00:00", "loyal1", 1.0, 0.0, None),
               ("E", "2023-07-03 10:00:00", None, None, 0.0, None)]
    names = ["order_id", "paid_at", "discount_code", "discount_price", "empty_seat_fraction_per_route",
             "mobile_number"]
    write_table(tmp_path, "train_tickets", {
        n: (pa.float64() if n in names[3:5] else pa.string(), list(c)) for n, c in zip(names, zip(*tickets))})
    write_table(tmp_path, "voucher_codes", {
        "seq": (pa.int64(), [1, 2]), "discountcode": (pa.string(), ["SALE1", "LOYAL1"]),
        "discountcategory": (pa.string(), ["Summer Campaign", "Loyalty"])})
    out = str(tmp_path / "rows.csv")
    rows = sales.train_campaign_drilldown(spark, str(tmp_path), output_path=out).collect()
    seat = ("A", date(2023, 7, 2), "123", "sale1y", "Summer Campaign", 0.0, 1.0, "campaign")
    assert [tuple(r) for r in rows] == [seat, seat, (
        "B", date(2023, 7, 9), "2000000001", "sale1x", "Summer Campaign", 5.0, 1.5, "campaign")]
    assert [r["order_id"] for r in spark.read.csv(out, header=True).collect()] == ["A", "A", "B"]


def test_approximate_counts_keep_their_bounds(spark, sf_mid):
    exact = sales.daily_channel_orders(spark, sf_mid).toPandas().set_index(["vertical", "day", "label"])
    got = sales.approx_channel_orders(spark, sf_mid).toPandas().set_index(exact.index.names)
    assert set(got.index) == set(exact.index)
    orders = exact["orders"].reindex(got.index)
    error = (got["orders_approx"] - orders).abs() / orders.clip(lower=1)
    assert (error <= 0.05).mean() >= 0.95 and (error[orders < 100] == 0).all()
    np.testing.assert_allclose(got["units"].astype(float), exact["units"].reindex(got.index).astype(float))

    rows = sales.attributed_sales(spark, sf_mid, sales._window("2023-07-01", "2023-07-31")).select(
        "vertical", "label", "phone").toPandas()
    customers = rows.assign(phone=rows["phone"].str[-10:]).groupby(["vertical", "label"])["phone"].nunique()
    counted = sales.approx_distinct_customers(spark, sf_mid).toPandas().set_index(["vertical", "label"])
    assert set(counted.index) == set(customers.index)
    error = (counted["customers_approx"] - customers).abs() / customers.clip(lower=1)
    assert (error <= 0.05).mean() >= 0.95


def test_approximate_quantiles_are_values_near_the_exact_rank(spark, sf_mid):
    rows = sales.attributed_sales_rows(spark, sf_mid).toPandas()
    keys = ["vertical", "label"]
    baskets = rows.dropna(subset="order_id").groupby([*keys, "order_id"])["units"].sum(min_count=1)
    discounts = rows.dropna(subset=["discount", "code"]).set_index(keys)["discount"]
    for found, values in ((sales.approx_basket_quantiles(spark, sf_mid), baskets.dropna()),
                          (sales.approx_discount_quantiles(spark, sf_mid), discounts)):
        found = found.toPandas().set_index(keys)
        groups = dict(list(values.groupby(level=keys)))
        assert set(found.index) == set(groups)
        for key, row in found.iterrows():
            ordered = np.sort(groups[key].to_numpy(float))
            for name, value in row.items():
                low, high = np.searchsorted(ordered, value), np.searchsorted(ordered, value, "right")
                wanted = int(name[1:]) / 100 * len(ordered)
                slack = 0.01 * len(ordered) + 1
                assert low < high and low - slack <= wanted <= high + slack


def test_manual_shares_are_kept_and_the_rest_follows_units(spark):
    report = spark.createDataFrame(
        [("hotel", "crm", 30.0), ("hotel", "other", 10.0), ("hotel", "adwords", 60.0), ("hotel", "seo", 0.0),
         ("hotel", "total", 100.0), ("bus", "crm", 1.0), ("bus", "other", 3.0), ("train", "crm", 5.0),
         ("flight", "crm", None), ("brand", "seo", 4.0)], "vertical string, channel string, units double")
    projections = spark.createDataFrame([("hotel", 1000.0), ("bus", 80.0)], "vertical string, projected double")
    weights = {("hotel", "adwords"): 0.5, ("hotel", "sms"): 0.1, ("train", "crm"): 0.2, ("flight", "pr"): 0.3,
               ("flight", "sms"): 0.1}
    got = {(r["vertical"], r["channel"]): (r["weight"], r["manual"], r["allocated"]) for r in
           planning.allocate_by_judgement(projections, report, weights).collect()}
    near = pytest.approx
    assert got == {
        ("hotel", "adwords"): (0.5, True, near(500)), ("hotel", "sms"): (0.1, True, near(100)),
        ("hotel", "crm"): (near(0.3), False, near(300)), ("hotel", "other"): (near(0.1), False, near(100)),
        ("bus", "crm"): (0.25, False, near(20)), ("bus", "other"): (0.75, False, near(60)),
        ("train", "crm"): (near(1), True, None),
        ("flight", "pr"): (near(0.75), True, None), ("flight", "sms"): (near(0.25), True, None)}
    plain = {(r["vertical"], r["channel"]): r["weight"] for r in planning.allocate(projections, report).collect()}
    assert plain["bus", "crm"] == 0.25
    none = planning.allocate_by_judgement(projections, report, {}).collect()
    assert {(r["vertical"], r["channel"]): r["weight"] for r in none} == plain


@pytest.mark.parametrize("weights", [{("bus", "crm"): 0.7, ("bus", "sms"): 0.4}, {("bus", "crm"): -0.1}])
def test_impossible_manual_shares_are_refused(weights):
    with pytest.raises(ValueError):
        planning.checked_weights(weights)
