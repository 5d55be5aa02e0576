"""Chosen methods, pre-sale days, next month's plan and voucher reviews on hand-worked cases."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from chanlens.operators import methods, presales
from chanlens.operators import timeseries as ts
from chanlens.plans import actuals, planning

FIRST = date(2023, 5, 1)
WEEK = [3.0, -1.0, 4.0, -2.0, 0.0, -5.0, 1.0]


def frame(spark, series: dict[str, list]):
    return spark.createDataFrame([(name, FIRST + timedelta(i), float(v))
                                  for name, values in series.items() for i, v in enumerate(values)],
                                 "series string, day date, units double")


def line(n: int, slope: float = 2.0) -> list[float]:
    return [200 + slope * i + WEEK[i % 7] for i in range(n)]


def test_each_series_gets_the_method_that_erred_least(spark):
    rng = np.random.default_rng(6)
    noisy = 100 + 20 * np.tile(WEEK, 12) + rng.normal(0, 9, 84)
    series = {"a/climb": line(70), "a/noisy": noisy, "a/steps": np.repeat(rng.integers(50, 400, 12), 7),
              "a/flat": [5] * 60, "a/short": line(55)}
    rows = frame(spark, series)
    got = {}
    for r in methods.best_method_forecast(rows, 9).collect():
        got.setdefault(r["series"], []).append(r)
    for name, values in series.items():
        values, found = np.array(values, float), sorted(got[name], key=lambda r: r["step"])
        assert [(r["step"], r["day"]) for r in found] == [
            (k, FIRST + timedelta(len(values) + k - 1)) for k in range(1, 10)]
        if name == "a/short":
            assert {(r["method"], r["model_error"], r["mean_error"]) for r in found} == {("model", None, None)}
            continue
        week, mean = [], []
        for cut in (len(values) - k for k in (7, 14, 21, 28)):
            for day in range(cut, cut + 7):
                same = [values[d] for d in range(day - 7, -1, -7)]
                week.append(abs(same[0] - values[day]))
                mean.append(abs(np.mean(same[:4]) - values[day]))
        assert found[0]["week_error"] == pytest.approx(np.mean(week))
        assert found[0]["mean_error"] == pytest.approx(np.mean(mean))
        model = []
        for cut in (len(values) - k for k in (7, 14, 21, 28)) if name == "a/noisy" else ():
            ahead = ts.series_forecast(ts.arima_drift_fit(frame(spark, {name: values[:cut]})), 7).orderBy("step")
            model += [abs(r["forecast"] - values[cut + k]) for k, r in enumerate(ahead.collect())]
        if model:
            assert found[0]["model_error"] == pytest.approx(np.mean(model))
        errors = [found[0][f"{m}_error"] for m in methods.METHODS]
        want = next(m for m, e in zip(methods.METHODS, errors) if e <= min(errors) + 0.001 * np.abs(values).mean())
        assert {r["method"] for r in found} == {want}
    assert got["a/climb"][0]["method"] == "model" and got["a/flat"][0]["method"] == "model"
    assert sorted(got["a/noisy"], key=lambda r: r["step"])[8]["method"] == "mean"


def test_presale_days_neither_bend_nor_miss_the_forecast(spark):
    values = line(84)
    spiked = list(values)
    spiked[40] *= 5
    spiked[47] *= 3
    rows = frame(spark, {"train": spiked, "bus": spiked})
    days = {"train": [FIRST + timedelta(d) for d in (40, 47, 86)]}
    start = FIRST + timedelta(80)
    got = {r["series"]: r for r in presales.forecast_with_presales(rows, days, start, 5).collect()}
    # Each spike has one plain neighbour left, a week away on the side without the other spike.
    usual = values[33] + values[54]
    lift = (spiked[40] + spiked[47]) / usual
    assert got["train"]["lift"] == pytest.approx(lift)
    learned = list(spiked)
    learned[40], learned[47] = values[33], values[54]
    path = [r["forecast"] for r in ts.series_forecast(ts.arima_drift_fit(frame(spark, {"train": learned})), 5)
            .orderBy("step").collect()]
    assert got["train"]["forecast_sum"] == pytest.approx(sum(path) + (lift - 1) * path[2])
    assert got["train"]["actual_to_date"] == pytest.approx(sum(values[80:]))
    plain = {r["series"]: r for r in ts.forecast_summary(rows, start, 5).collect()}
    none = {r["series"]: r for r in presales.forecast_with_presales(rows, {}, start, 5).collect()}
    for column in ("actual_to_date", "forecast_sum", "projected", "status"):
        assert got["bus"][column] == pytest.approx(plain["bus"][column])
        assert none["train"][column] == pytest.approx(plain["train"][column])
    assert none["train"]["lift"] == got["bus"]["lift"] == 1


def test_growth_adds_the_days_that_have_not_come(spark):
    month, before = date(2023, 7, 1), date(2023, 6, 1)
    rows = frame(spark, {"bus/a": line(75), "bus/b": [10] * 75, "hotel/a": [0] * 75, "train/a": [9] * 33 + [0] * 42})
    late = frame(spark, {"bus/late": [1000] * 20}).withColumn("day", F.date_add("day", 50))
    got = {r["key"]: r["growth"] for r in planning.series_growth(
        rows.union(late), month, before, date(2023, 7, 31)).collect()}
    units = line(92)  # 1 May to 31 July, beyond the last known day as the line goes on
    assert got["bus"] == pytest.approx((sum(units[61:]) + 310) / (sum(units[31:61]) + 300), abs=1e-4)
    assert got["hotel"] == 1 and 0 <= got["train"] < 1


def test_drafted_plan_is_the_last_report_times_growth(spark, sf_small):
    plan = {(r["vertical"], r["channel"]): r for r in planning.draft_month_plan(spark, sf_small).collect()}
    assert len(plan) == 96 and {r["month"] for r in plan.values()} == {date(2023, 8, 1)}
    report = actuals.report_rows(spark, sf_small).where("channel <> 'total'").collect()
    ratios = {}
    for r in report:
        row = plan["int_hotel" if r["vertical"] == "Inthotel" else r["vertical"], r["channel"]]
        if r["vertical"] in ("hotel", "flight", "train") and (r["units"] or 0) > 0:
            ratios.setdefault(r["vertical"], []).append(row["units"] / r["units"])
            assert row["orders"] == pytest.approx(r["orders"] * ratios[r["vertical"]][-1])
        elif r["vertical"] in ("hotel", "flight", "train", "brand"):
            assert (row["budget"], row["units"]) == (r["budget"], r["units"])
    assert ratios and all(max(found) == pytest.approx(min(found)) for found in ratios.values())
