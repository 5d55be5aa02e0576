"""Level shifts, spike days, training cut-offs and projection ranges on hand-worked series."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest

from chanlens.operators import shifts
from chanlens.operators import timeseries as ts
from chanlens.operators.arima import fit_ar1_drift
from chanlens.operators.stl import stl_decompose
from chanlens.plans import forecast

FIRST = date(2023, 5, 1)


def frame(spark, series: dict[str, list]):
    return spark.createDataFrame([(name, FIRST + timedelta(i), None if v is None else float(v))
                                  for name, values in series.items() for i, v in enumerate(values)],
                                 "series string, day date, units double")


def brute_shift(values: np.ndarray) -> tuple[int, float]:
    left = {k: ((values[:k] - values[:k].mean()) ** 2).sum() + ((values[k:] - values[k:].mean()) ** 2).sum()
            for k in range(14, len(values) - 13)}
    least = min(left.values())
    return (min(k for k, v in left.items() if v <= least * (1 + 1e-9)),
            1 - least / ((values - values.mean()) ** 2).sum())


def test_level_shift_equals_trying_every_cut(spark):
    rng = np.random.default_rng(5)
    series = {f"s/{i}": rng.integers(0, 40, 28 + 7 * i) + 30.0 * (np.arange(28 + 7 * i) >= 15 + i)
              for i in range(6)}
    got = {r["series"]: r for r in shifts.level_shift(frame(spark, series)).collect()}
    assert set(got) == set(series)
    for name, values in series.items():
        cut, explained = brute_shift(values)
        assert got[name]["shift_day"] == FIRST + timedelta(cut)
        assert got[name]["explained"] == pytest.approx(explained, abs=1e-9)
        assert got[name]["mean_before"] == pytest.approx(values[:cut].mean())
        assert got[name]["mean_after"] == pytest.approx(values[cut:].mean())


def test_level_shift_of_steps_constants_and_ties(spark):
    step = [5] * 20 + [1_000_005] * 20
    got = {r["series"]: r for r in shifts.level_shift(frame(spark, {
        "step": step, "small": [v * 1e-6 for v in step], "flat": [0.1] * 30,
        "even": ([0] * 7 + [1] * 7) * 4, "short": [1] * 27, "gap": [1] * 15 + [None] + [2] * 20,
    })).collect()}
    assert set(got) == {"step", "small", "flat", "even"}
    for name in ("step", "small"):
        assert got[name]["shift_day"] == FIRST + timedelta(20)
        assert got[name]["explained"] == pytest.approx(1)
    assert (got["step"]["mean_before"], got["step"]["mean_after"]) == (5, 1_000_005)
    assert got["flat"]["shift_day"] == FIRST + timedelta(14) and got["flat"]["explained"] == 0
    assert got["even"]["shift_day"] == FIRST + timedelta(brute_shift(np.array(([0.0] * 7 + [1] * 7) * 4))[0])


def test_spike_days_match_the_definition(spark):
    rng = np.random.default_rng(8)
    values = 100 + 10 * (np.arange(91) % 7 == 4) + rng.normal(0, 2, 91)
    values[[30, 60]] += [80, -60]
    rows = frame(spark, {"train/a": values, "bus/flat": [7.0] * 40})
    for k in (3, 5, 8):
        got = {r["day"]: r for r in shifts.spike_days(ts.stl_components(rows), k).collect()}
        seasonal, trend, rest = stl_decompose(values)
        away = np.abs(rest - np.median(rest))
        want = np.flatnonzero(away > k * np.median(away))
        assert set(got) == {FIRST + timedelta(int(i)) for i in want}
        assert {30, 60} <= set(want)
        for i in want:
            r = got[FIRST + timedelta(int(i))]
            assert r["expected"] == pytest.approx(seasonal[i] + trend[i] + np.median(rest))
            assert r["excess"] == pytest.approx(values[i] - r["expected"])


def test_a_cutoff_changes_its_own_series_only(spark):
    rng = np.random.default_rng(2)
    shifted = np.concatenate([rng.integers(15, 25, 40), rng.integers(85, 95, 40)])
    rows = frame(spark, {"flight/a": shifted, "hotel/a": shifted, "bus/a": [3] * 80})
    start = FIRST + timedelta(70)

    def summary(cutoffs):
        loaded = forecast.with_cutoffs(ts.load_daily_series(rows), cutoffs)
        return {r["series"]: r for r in ts.forecast_after_cutoffs(loaded, start, 7).collect()}

    whole = {r["series"]: r for r in ts.forecast_summary(rows, start, 7).collect()}
    got = summary({"flight/a": FIRST + timedelta(40), "bus/a": FIRST + timedelta(200)})
    for column in ("actual_to_date", "forecast_sum", "projected", "status"):
        assert got["hotel/a"][column] == whole["hotel/a"][column]
    assert (got["hotel/a"]["train_from"], got["hotel/a"]["train_days"]) == (FIRST, 80)
    recent = {r["series"]: r for r in ts.forecast_summary(
        rows.where(rows.day >= FIRST + timedelta(40)), start, 7).collect()}["flight/a"]
    assert got["flight/a"]["train_from"] == FIRST + timedelta(40) and got["flight/a"]["train_days"] == 40
    assert got["flight/a"]["projected"] == recent["projected"]
    assert tuple(got["bus/a"]) == ("bus/a", None, 0, 0.0, None, None, "short")
    # A cut-off inside the period leaves earlier actuals out as well.
    late = summary(spark.createDataFrame([("hotel/a", FIRST + timedelta(75))], "series string, cutoff date"))
    assert late["hotel/a"]["actual_to_date"] == pytest.approx(shifted[75:].sum())
    assert late["hotel/a"]["status"] == "short"
    default = summary(None)
    assert default["flight/a"]["train_from"] == date(2023, 6, 7)
    assert default["hotel/a"]["train_from"] == FIRST


def test_cutoff_job_writes_its_summary(spark, sf_small, tmp_path):
    got = forecast.forecast_with_cutoffs(spark, sf_small, output_path=str(tmp_path / "out"))
    stored = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(map(str, got.collect())) == sorted(map(str, stored.collect()))
    assert got.count() == forecast.daily_series_load(spark, sf_small).select("series").distinct().count()


def test_range_follows_from_simulated_shocks(spark):
    rng = np.random.default_rng(4)
    values = 200 + np.cumsum(rng.normal(0, 5, 84)) + np.tile([0, 3, 9, -4, 1, -8, 2], 12)
    rows = frame(spark, {"hotel/a": values, "hotel/line": np.arange(84) * 2.0})
    start = FIRST + timedelta(80)
    one = {r["series"]: r for r in ts.projection_range(rows, start, 1).collect()}
    ten = {r["series"]: r for r in ts.projection_range(rows, start, 10).collect()}
    seasonal, _, _ = stl_decompose(values)
    phi, _, sigma2 = fit_ar1_drift(np.diff(values - seasonal))
    assert one["hotel/a"]["sd"] == pytest.approx(np.sqrt(sigma2))
    shocks = rng.normal(0, np.sqrt(sigma2), (200_000, 10))
    change, level, total = 0.0, 0.0, 0.0
    for day in range(10):
        change = phi * change + shocks[:, day]
        level = level + change
        total = total + level
    assert ten["hotel/a"]["sd"] == pytest.approx(total.std(), rel=0.01)
    assert ten["hotel/line"]["sd"] == pytest.approx(0, abs=1e-6)
    summary = {r["series"]: r["projected"] for r in ts.forecast_summary(rows, start, 10).collect()}
    for name, r in ten.items():
        assert r["projected"] == summary[name]
        assert r["high"] - r["projected"] == pytest.approx(1.96 * r["sd"])
        assert r["projected"] - r["low"] == pytest.approx(1.96 * r["sd"])
