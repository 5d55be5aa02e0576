"""Customer profiles, moves between lines and what orders do after spend, on made-up rows."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from chanlens.operators import response
from chanlens.plans import loyalty

SALES = "customer string, vertical string, label string, order_id string, code string, sold_at timestamp_ntz"


def at(day: int, hour: int = 0) -> datetime:
    return datetime(2023, 7, day, hour)


# Made up for the test: ties in time, orders under two labels, equal ids in two lines, no ids.
ROWS = [
    ("a", "train", "crm", "T1", "x", at(3, 9)), ("a", "hotel", "organic", "H1", None, at(3, 9)),
    ("a", "hotel", "crm", "H1", "y", at(3, 9)), ("a", "hotel", "crm", "T1", None, at(9, 1)),
    ("a", "train", "organic", None, "z", at(30, 23)),
    ("b", "flight", "loyalty", "F1", None, at(4, 23)), ("b", "hotel", "organic", "H2", None, at(5, 1)),
    ("b", "train", "organic", "T2", None, at(4, 23)), ("b", "int_hotel", "organic", "I1", "k", at(20)),
    ("c", "hotel", "guarantee_organic", None, "c", datetime(1969, 12, 31, 23)),
]


def test_profiles_break_ties_by_name_and_count_orders_once(spark):
    for copies in (1, 3):
        rows = spark.createDataFrame(ROWS * copies, SALES).repartition(5)
        got = {r["customer"]: tuple(r)[1:] for r in loyalty.profiles(rows).collect()}
        assert got == {
            "a": (date(2023, 7, 3), "hotel", "crm", date(2023, 7, 30), 3, 2, ["hotel", "train"]),
            "b": (date(2023, 7, 4), "flight", "loyalty", date(2023, 7, 20), 4, 1,
                  ["flight", "hotel", "int_hotel", "train"]),
            "c": (date(1969, 12, 31), "hotel", "guarantee_organic", date(1969, 12, 31), 0, 0, ["hotel"]),
        }


def test_moves_between_lines_need_a_strictly_later_start(spark):
    rows = spark.createDataFrame(ROWS * 2, SALES)
    got = {(r["from_vertical"], r["to_vertical"]): tuple(r)[2:] for r in loyalty.line_changes(rows).collect()}
    # a starts in hotel and train at once; b reaches hotel two hours, but one date, after flight.
    assert got == {
        ("flight", "hotel"): (1, 1, 1.0, 1.0), ("train", "hotel"): (1, 2, 0.5, 1.0),
        ("flight", "int_hotel"): (1, 1, 1.0, 16.0), ("train", "int_hotel"): (1, 2, 0.5, 16.0),
        ("hotel", "int_hotel"): (1, 3, 1 / 3, 15.0),
    }


def orders_and_spend(spark, orders: list[int], spend: dict[str, list[float]], line: str = "bus"):
    days = [date(2023, 7, 1) + timedelta(i) for i in range(len(orders))]
    sales = [(line, day, f"{day}-{i}") for day, n in zip(days, orders) for i in range(n)]
    costs = [(line, channel, day, float(cost)) for channel, amounts in spend.items()
             for day, cost in zip(days, amounts) if cost]
    return (spark.createDataFrame(sales * 2, "vertical string, day date, order_id string"),
            spark.createDataFrame(costs, "vertical string, channel string, day date, cost double"))


def test_orders_fill_a_calendar_and_follow_spend_three_days_later(spark):
    spend = [0, 9, 0, 0, 4, 0, 1, 0, 0, 7, 0, 2, 0, 0, 0, 3, 0]
    orders = [2, 0, 0] + [s + 1 for s in spend[:-3]]
    orders[6] = 0 if spend[3] == 0 else orders[6]
    sales, costs = orders_and_spend(spark, orders, {"sms": spend, "pr": [5] * 17})
    timeline = response.daily_orders(sales)
    assert [r["orders"] for r in timeline.orderBy("day").collect()] == orders
    before = costs.union(spark.createDataFrame([("bus", "seo", date(2023, 6, 1), 4.0)], costs.schema))
    got = {(r["channel"], r["lag"]): r for r in response.correlation_by_lag(timeline, before).collect()}
    assert set(got) == {(c, lag) for c in ("sms", "pr") for lag in range(15)}
    for lag in range(15):
        assert got["sms", lag]["days"] == 17 - lag
        assert got["pr", lag]["correlation"] is None
        if lag < 14:
            want = np.corrcoef(spend[:17 - lag], orders[lag:])[0, 1]
            assert got["sms", lag]["correlation"] == pytest.approx(want)
    assert max(range(9), key=lambda lag: got["sms", lag]["correlation"]) == 3
    sales, costs = orders_and_spend(spark, [1, 2, 4], {"sms": [1, 0, 2]})
    short = {r["lag"]: (r["days"], r["correlation"]) for r in response.correlation_by_lag(
        response.daily_orders(sales), costs).collect()}
    assert short[0] == (3, pytest.approx(np.corrcoef([1, 0, 2], [1, 2, 4])[0, 1]))
    assert [short[lag] for lag in range(1, 15)] == [(2, None), (1, None)] + [(0, None)] * 12


def test_known_response_is_recovered(spark):
    rng = np.random.default_rng(1)
    n = 70
    sms, seo = rng.integers(0, 9, n), rng.integers(0, 9, n) * (np.arange(n) % 3 == 0)
    effect = 2 * response.carried(sms * 4.0, 0.5) + 4 * response.carried(seo * 2.0, 0.5)
    orders = np.round(effect + 5 + np.arange(n) + 3 * (np.arange(n) % 7 == 2)).astype(int)
    sales, costs = orders_and_spend(spark, orders.tolist(), {
        "sms": sms * 4.0, "seo": seo * 2.0, "pr": seo * 6.0})
    timeline = response.daily_orders(sales)
    alone = {r["channel"]: r for r in response.orders_gained(
        timeline, costs.where("channel <> 'pr'")).collect()}
    assert alone["sms"]["orders_gained"] == pytest.approx(2 * response.carried(sms * 4.0, 0.5).sum(), rel=0.01)
    assert alone["seo"]["orders_gained"] == pytest.approx(4 * response.carried(seo * 2.0, 0.5).sum(), rel=0.01)
    assert 0 < alone["sms"]["std_error"] < 20
    assert alone["sms"]["cost_per_order"] == pytest.approx(sms.sum() * 4 / alone["sms"]["orders_gained"])
    # pr is spent with seo, day by day: their effects cannot be told apart, that of sms can.
    mixed = {r["channel"]: r for r in response.orders_gained(timeline, costs).collect()}
    assert tuple(mixed["pr"])[2:] == (seo.sum() * 6.0, None, None, None)
    assert mixed["seo"]["orders_gained"] is None
    assert mixed["sms"]["orders_gained"] == pytest.approx(alone["sms"]["orders_gained"])
    assert mixed["sms"]["std_error"] == pytest.approx(alone["sms"]["std_error"])


def test_least_squares_equals_the_normal_equations():
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(40, 5)) * [1, 1e6, 1, 1e-4, 1], rng.normal(size=40)
    b, error = response.least_squares(x, y)
    inverse = np.linalg.inv(x.T @ x)
    rest = y - x @ (inverse @ x.T @ y)
    assert b == pytest.approx(inverse @ x.T @ y)
    assert error == pytest.approx(np.sqrt(np.diag(inverse) * (rest @ rest) / 35))
    b, error = response.least_squares(x[:5], y[:5])
    assert x[:5] @ b == pytest.approx(y[:5]) and np.isnan(error).all()
    b, _ = response.least_squares(x[:3], y[:3])
    assert np.isnan(b).all()
