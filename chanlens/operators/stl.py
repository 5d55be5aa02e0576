"""Seasonal-trend decomposition by LOESS (Cleveland, Cleveland, McRae and Terpenning,
1990, Journal of Official Statistics 6(1)), additive and non-robust.

This is the per-series NumPy kernel run inside Spark tasks (one daily series per
call).  Without robustness weights every smoother in the procedure is a weighted
sum over a short span, with weights that depend on the series' length alone.  They
are built once per length and take memory in proportion to it.  The smoothers follow
the original procedure: cycle-subseries LOESS extended by one point at each end,
low-pass filter (moving averages of period, period and 3, then LOESS), trend
LOESS, all with tricube weights and local linear fits.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class StlSettings:
    period: int = 7
    seasonal: int = 7
    trend: int = 15
    low_pass: int = 9
    seasonal_deg: int = 1
    trend_deg: int = 1
    low_pass_deg: int = 1
    inner: int = 5


DEFAULT_STL = StlSettings()


class Smoother(NamedTuple):
    """Each smoothed value is the sum of the values at its ``places`` times their ``weights``."""

    places: np.ndarray
    weights: np.ndarray

    def __call__(self, y: np.ndarray) -> np.ndarray:
        return (self.weights * y[self.places]).sum(axis=1)


def smoother(fits: list[tuple[np.ndarray, np.ndarray]]) -> Smoother:
    """One smoother from the places and weights of every value; shorter ones are filled with 0."""
    shape = len(fits), max(len(places) for places, _ in fits)
    out = Smoother(np.zeros(shape, int), np.zeros(shape))
    for row, (places, weights) in enumerate(fits):
        out.places[row, :len(places)] = places
        out.weights[row, :len(places)] = weights
    return out


def _odd_at_least_3(x: int) -> int:
    x = max(3, x)
    return x + 1 if x % 2 == 0 else x


def _local_weights(n: int, span: int, deg: int, xs: float, nleft: int, nright: int):
    """Weights of the local fit at ``xs`` over positions nleft..nright (1-based), or None."""
    j = np.arange(nleft, nright + 1, dtype=float)
    h = max(xs - nleft, nright - xs)
    if span > n:
        h += (span - n) // 2
    r = np.abs(j - xs)
    w = np.zeros_like(j)
    if h > 0:
        inside = r <= 0.999 * h
        near = r <= 0.001 * h
        w[inside] = (1.0 - (r[inside] / h) ** 3) ** 3
        w[near] = 1.0
    else:
        w[r <= 0.0] = 1.0
    total = w.sum()
    if total <= 0.0:
        return None
    w = w / total
    if h > 0 and deg > 0:
        centre = float((w * j).sum())
        spread = float((w * (j - centre) ** 2).sum())
        if np.sqrt(spread) > 0.001 * (n - 1):
            slope = (xs - centre) / spread
            w = w * (slope * (j - centre) + 1.0)
    return w


def loess_fits(n: int, span: int, deg: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Places (from 0) and weights of the LOESS fit of ``span`` points at every position."""
    width, half = min(span, n), (span + 1) // 2
    fits = []
    for i in range(1, n + 1):
        first = min(max(1, i - half + 1), n - width + 1)
        w = _local_weights(n, span, deg, float(i), first, first + width - 1) if n > 1 else None
        fits.append((np.array([i - 1]), np.ones(1)) if w is None
                    else (np.arange(first - 1, first - 1 + width), w))
    return fits


def subseries_smoother(n: int, period: int, span: int, deg: int) -> Smoother:
    """Smooth each cycle-subseries and extend it one cycle at both ends.

    Maps a series of length n to the extended seasonal of length n + 2 * period.
    """
    out = [None] * (n + 2 * period)
    for j in range(period):
        k = (n - j - 1) // period + 1
        width = min(span, k)
        fits = loess_fits(k, span, deg)
        before = _local_weights(k, span, deg, 0.0, 1, width)
        after = _local_weights(k, span, deg, float(k + 1), k - width + 1, k)
        fits = [fits[0] if before is None else (np.arange(width), before), *fits,
                fits[-1] if after is None else (np.arange(k - width, k), after)]
        out[j::period] = [(j + period * places, weights) for places, weights in fits]
    return smoother(out)


def _moving_average(y: np.ndarray, span: int) -> np.ndarray:
    return np.convolve(y, np.full(span, 1.0 / span), "valid")


def stl_smoothers(n: int, settings: StlSettings = DEFAULT_STL,
                  cache: dict | None = None) -> tuple[Smoother, Smoother, Smoother]:
    """The cycle-subseries, low-pass and trend smoothers for a series of length n.

    ``cache`` (keyed by length and settings) lets one task reuse them across the many
    series of equal length it decomposes.
    """
    if cache is not None and (n, settings) in cache:
        return cache[(n, settings)]
    found = (subseries_smoother(n, max(2, settings.period), _odd_at_least_3(settings.seasonal),
                                settings.seasonal_deg),
             smoother(loess_fits(n, _odd_at_least_3(settings.low_pass), settings.low_pass_deg)),
             smoother(loess_fits(n, _odd_at_least_3(settings.trend), settings.trend_deg)))
    if cache is not None:
        cache[(n, settings)] = found
    return found


def stl_decompose(y: np.ndarray, settings: StlSettings = DEFAULT_STL,
                  cache: dict | None = None):
    """Seasonal, trend and remainder of one regular series (remainder = y - both)."""
    y = np.asarray(y, dtype=float)
    cycles, low_pass, trend_of = stl_smoothers(len(y), settings, cache)
    period, trend = max(2, settings.period), np.zeros(len(y))
    for _ in range(settings.inner):
        extended = cycles(y - trend)
        level = _moving_average(_moving_average(_moving_average(extended, period), period), 3)
        seasonal = extended[period:period + len(y)] - low_pass(level)
        trend = trend_of(y - seasonal)
    return seasonal, trend, y - seasonal - trend
