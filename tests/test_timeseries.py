"""Forecast operators: STL against a step-by-step implementation, model identities, series checks."""

from datetime import date, timedelta

import numpy as np
import pytest

from chanlens.operators import timeseries as ts
from chanlens.operators.arima import fit_ar1_drift, forecast_path, profile_loglik
from chanlens.operators.stl import stl_decompose, stl_smoothers


# --- a plain, loop-by-loop STL (Cleveland et al. 1990), used as the reference ---

def _est(y, n, span, deg, xs, nleft, nright):
    h = max(xs - nleft, nright - xs)
    if span > n:
        h += (span - n) // 2
    w = np.zeros(n + 1)
    a = 0.0
    for j in range(nleft, nright + 1):
        r = abs(j - xs)
        if r <= 0.999 * h:
            w[j] = 1.0 if r <= 0.001 * h else (1 - (r / h) ** 3) ** 3
            a += w[j]
    if a <= 0:
        return None
    w[nleft:nright + 1] /= a
    if h > 0 and deg > 0:
        c0 = sum(w[j] * j for j in range(nleft, nright + 1))
        c = sum(w[j] * (j - c0) ** 2 for j in range(nleft, nright + 1))
        if np.sqrt(c) > 0.001 * (n - 1):
            b = (xs - c0) / c
            for j in range(nleft, nright + 1):
                w[j] *= b * (j - c0) + 1
    return sum(w[j] * y[j] for j in range(nleft, nright + 1))


def _ess(y, n, span, deg):
    """Smooth y[1..n] (1-based, y[0] unused)."""
    ys = np.zeros(n + 1)
    if n < 2:
        ys[1] = y[1]
        return ys
    if span >= n:
        for i in range(1, n + 1):
            v = _est(y, n, span, deg, i, 1, n)
            ys[i] = y[i] if v is None else v
        return ys
    nleft, nright, half = 1, span, (span + 1) // 2
    for i in range(1, n + 1):
        if i > half and nright != n:
            nleft, nright = nleft + 1, nright + 1
        v = _est(y, n, span, deg, i, nleft, nright)
        ys[i] = y[i] if v is None else v
    return ys


def _ma(x, length):
    return np.array([x[i:i + length].mean() for i in range(len(x) - length + 1)])


def reference_stl(values, period=7, ns=7, nt=15, nl=9, inner=5):
    n = len(values)
    y = np.concatenate([[0.0], values])
    trend = np.zeros(n + 1)
    season = np.zeros(n + 1)
    for _ in range(inner):
        detr = y - trend
        ext = np.zeros(n + 2 * period + 1)
        for j in range(1, period + 1):
            k = (n - j) // period + 1
            sub = np.concatenate([[0.0], [detr[(i - 1) * period + j] for i in range(1, k + 1)]])
            sm = _ess(sub, k, ns, 1)
            out = np.zeros(k + 2)
            out[1:k + 1] = sm[1:k + 1]
            v = _est(sub, k, ns, 1, 0, 1, min(ns, k))
            out[0] = out[1] if v is None else v
            v = _est(sub, k, ns, 1, k + 1, max(1, k - ns + 1), k)
            out[k + 1] = out[k] if v is None else v
            for m in range(k + 2):
                ext[m * period + j] = out[m]
        low = _ma(_ma(_ma(ext[1:], period), period), 3)
        low = _ess(np.concatenate([[0.0], low]), n, nl, 1)
        season = np.concatenate([[0.0], ext[period + 1:period + n + 1] - low[1:]])
        trend = _ess(y - season, n, nt, 1)
    return season[1:], trend[1:]


def _weekly(n, seed=3, noise=5.0, trend=0.8):
    rng = np.random.default_rng(seed)
    t = np.arange(n)
    pattern = np.array([0, 5, 8, 3, -2, -30, 10], dtype=float)
    return 100 + trend * t + pattern[t % 7] + rng.normal(0, noise, n)


@pytest.mark.parametrize("n", [14, 15, 23, 60, 153])
def test_stl_matches_stepwise_procedure(n):
    y = _weekly(n, seed=n)
    seasonal, trend, remainder = stl_decompose(y)
    ref_season, ref_trend = reference_stl(y)
    scale = np.mean(np.abs(y))
    assert np.max(np.abs(seasonal - ref_season)) <= 1e-9 * scale
    assert np.max(np.abs(trend - ref_trend)) <= 1e-9 * scale
    assert np.allclose(seasonal + trend + remainder, y, rtol=1e-12, atol=0)


def test_stl_continues_a_line_plus_weekly_pattern():
    n = 70
    t = np.arange(n, dtype=float)
    pattern = np.array([1, -2, 3, 0, 4, -6, 0], dtype=float)
    y = 10 + 2 * t + pattern[t.astype(int) % 7]
    seasonal, trend, _ = stl_decompose(y)
    assert np.allclose(trend[10:-10], (10 + 2 * t)[10:-10], atol=1e-6)
    path = forecast_path(y[-1] - seasonal[-1], 2.0, 0.0, 2.0, seasonal[-7:], 14)
    future = 10 + 2 * np.arange(n, n + 14) + pattern[np.arange(n, n + 14) % 7]
    assert np.allclose(path, future, atol=1e-6)


def test_ar1_coefficient_is_recovered():
    rng = np.random.default_rng(7)
    phi, mu, m = 0.6, 1.5, 4000
    d = np.empty(m)
    d[0] = mu
    for t in range(1, m):
        d[t] = mu + phi * (d[t - 1] - mu) + rng.normal()
    est_phi, est_mu, sigma2 = fit_ar1_drift(d)
    assert abs(est_phi - phi) < 0.05 and abs(est_mu - mu) < 0.2 and abs(sigma2 - 1) < 0.1
    grid = np.linspace(-0.999, 0.999, 20001)
    assert abs(grid[np.argmax(profile_loglik(d, grid))] - est_phi) < 1e-4


def test_constant_differences_fit_without_noise():
    assert fit_ar1_drift(np.full(20, 3.0)) == (0.0, 3.0, 0.0)


def test_closed_form_equals_recursion():
    phi, mu, z, d_last = -0.4, 0.7, 50.0, 2.0
    season = np.array([1.0, -1.0, 2.0, 0.0, 0.5, -3.0, 0.5])
    path = forecast_path(z, d_last, phi, mu, season, 12)
    level, d = z, d_last
    rec = []
    for k in range(12):
        d = mu + phi * (d - mu)
        level += d
        rec.append(level + season[k % 7])
    assert np.allclose(path, rec)


def _series_frame(spark, rows):
    return spark.createDataFrame(rows, "series string, day date, units double")


def test_regularity_gap_fill_and_load(spark):
    start = date(2023, 3, 1)
    rows = [("a/x", start + timedelta(i), 1.0) for i in range(20)]
    rows += [("a/x", start, 2.0)]                                     # repeated day: added
    rows += [("b/y", start + timedelta(i), 1.0) for i in range(20) if i != 5]   # a gap
    rows += [("c/z", start + timedelta(i), None if i == 3 else 1.0) for i in range(20)]
    rows += [("d/w", start + timedelta(i), 1.0) for i in range(10)]   # too short
    rows += [("e/v", start, None), ("e/v", start, None)]             # all null stays null
    loaded = ts.load_daily_series(_series_frame(spark, rows))
    status = {r["series"]: (r["status"], r["missing_days"], r["null_days"], r["days"])
              for r in ts.series_regularity(loaded).collect()}
    assert status == {"a/x": ("ok", 0, 0, 20), "b/y": ("gaps", 1, 0, 19),
                      "c/z": ("nulls", 0, 1, 20), "d/w": ("short", 0, 0, 10),
                      "e/v": ("nulls", 0, 1, 1)}
    first = loaded.where("series = 'a/x' and day = date'2023-03-01'").first()
    assert first["units"] == 3.0
    filled = ts.gap_fill(loaded).where("series = 'b/y'").orderBy("day").collect()
    assert len(filled) == 20 and filled[5]["filled"] and filled[5]["units"] == 0.0


def test_fit_and_forecast_over_many_series(spark):
    start = date(2023, 3, 1)
    rows = []
    for s in range(6):
        y = _weekly(60, seed=s)
        rows += [(f"g{s % 2}/m{s}", start + timedelta(i), float(v)) for i, v in enumerate(y)]
    rows += [("g0/short", start + timedelta(i), 5.0) for i in range(5)]
    loaded = ts.load_daily_series(_series_frame(spark, rows))
    comps = ts.stl_components(loaded).where("series = 'g0/m0'").orderBy("day").toPandas()
    seasonal, trend, _ = stl_decompose(_weekly(60, seed=0))
    assert np.allclose(comps["seasonal"], seasonal) and np.allclose(comps["trend"], trend)
    fits = ts.arima_drift_fit(loaded)
    assert fits.count() == 6
    forecast = ts.series_forecast(fits, 10)
    got = forecast.where("series = 'g0/m0'").orderBy("step").toPandas()
    z = _weekly(60, seed=0) - seasonal
    phi, mu, _ = fit_ar1_drift(np.diff(z))
    want = forecast_path(z[-1], z[-1] - z[-2], phi, mu, seasonal[-7:], 10)
    assert np.allclose(got["forecast"], want)
    assert got["day"].iloc[0] == start + timedelta(60)
    summary = {r["series"]: r for r in ts.forecast_summary(loaded, date(2023, 4, 1), 10)
               .collect()}
    assert summary["g0/short"]["status"] == "short" and summary["g0/short"]["projected"] is None
    m0 = summary["g0/m0"]
    assert abs(m0["projected"] - (m0["actual_to_date"] + want.sum())) < 1e-6
    ls = ts.ar_drift_least_squares(ts.stl_components(loaded)).where("series = 'g0/m0'").first()
    d = np.diff(z)
    slope, intercept = np.polyfit(d[:-1], d[1:], 1)
    assert abs(ls["phi"] - slope) < 1e-9 and abs(ls["mu"] - intercept / (1 - slope)) < 1e-6
    assert ls["m"] == 59


def test_flight_terms_are_truncated(spark):
    start = date(2023, 3, 1)
    y = _weekly(40, seed=1) + 0.5
    rows = [(name, start + timedelta(i), float(v)) for name in ("flight/a", "hotel/a")
            for i, v in enumerate(y)]
    loaded = ts.load_daily_series(_series_frame(spark, rows))
    out = {r["series"]: r for r in ts.forecast_summary(loaded, date(2023, 3, 20), 5).collect()}
    f, h = out["flight/a"], out["hotel/a"]
    assert f["projected"] == float(int(f["actual_to_date"]) + int(f["forecast_sum"]))
    assert abs(h["projected"] - (h["actual_to_date"] + h["forecast_sum"])) < 1e-9
    rollup = {r["vertical"]: r for r in ts.vertical_rollup(
        ts.forecast_summary(loaded, date(2023, 3, 20), 5)).collect()}
    assert rollup["flight"]["series"] == 1 and rollup["flight"]["fitted"] == 1


def test_decomposition_needs_memory_in_proportion_to_the_days():
    size = {n: sum(part.nbytes for smoother in stl_smoothers(n) for part in smoother)
            for n in (500, 5000)}
    assert size[5000] < 11 * size[500]
    days = np.arange(5000)
    _, trend, remainder = stl_decompose(100 + 0.5 * days + np.array([6, -1, -1, -1, -1, -1, -1.0])[days % 7])
    inner = slice(200, -200)  # the ends, fitted from one side, reach some weeks inwards
    assert np.abs(remainder[inner]).max() < 1e-6
    assert np.abs(trend - 100 - 0.5 * days)[inner].max() < 1e-6


def test_range_backtest_equals_single_forecasts(spark):
    first, h = date(2023, 1, 1), 10
    values = {"hotel": _weekly(80, seed=5), "a b/c": _weekly(52, seed=6), "bus": _weekly(37, seed=7)}
    values["hotel"][-5] += 5000  # a day that no forecast could know
    rows = [(name, first + timedelta(days=i), float(v)) for name, y in values.items()
            for i, v in enumerate(y)]
    loaded = spark.createDataFrame(rows, "series string, day date, units double")
    found = {r["series"]: r for r in ts.range_backtest(loaded, h).collect()}
    assert {name: r["periods"] for name, r in found.items()} == {"hotel": 4, "a b/c": 2}
    for name, row in found.items():
        y, misses, held = values[name], [], 0
        for cut in [len(y) - h * k for k in range(1, row["periods"] + 1)]:
            seasonal, _, _ = stl_decompose(y[:cut])
            z = y[:cut] - seasonal
            phi, mu, sigma2 = fit_ar1_drift(np.diff(z))
            path = forecast_path(z[-1], z[-1] - z[-2], phi, mu, seasonal[-7:], h)
            weights = np.cumsum(np.cumsum(phi ** np.arange(h)))
            misses.append(y[cut:cut + h].sum() - path.sum())
            held += abs(misses[-1]) <= 1.96 * np.sqrt(sigma2 * (weights ** 2).sum())
        assert row["held"] == held and row["share_held"] == held / row["periods"]
        assert row["mean_miss"] == pytest.approx(np.mean(misses), rel=1e-6, abs=1e-6)
    assert found["hotel"]["held"] < 4
