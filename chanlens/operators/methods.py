"""Forecasting every series by the method that has erred least on it."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlens.operators.arima import fit_ar1_drift, forecast_path
from chanlens.operators.stl import DEFAULT_STL, StlSettings, stl_decompose
from chanlens.operators.timeseries import regular_series

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WEEK = 7
TRIALS = 4
# A trial keeps half of the shortest series that has one to learn from.
SHORTEST_TRIED = 2 * TRIALS * WEEK
# An earlier method stays if it errs more than the best by no more than this share of the units.
NEARLY = 0.001
METHODS = ("model", "week", "mean")
FORECAST_SCHEMA = ("series string, step int, day date, method string, forecast double, "
                   "model_error double, week_error double, mean_error double")


def forecasts(y: np.ndarray, h: int, settings: StlSettings, cache: dict) -> np.ndarray:
    """The next ``h`` days by each method: the fitted model, last week, the mean of four weeks."""
    seasonal, _, _ = stl_decompose(y, settings, cache)
    level = y - seasonal
    phi, mu, _ = fit_ar1_drift(np.diff(level))
    model = forecast_path(level[-1], level[-1] - level[-2], phi, mu, seasonal[-settings.period:], h)
    weeks = y[len(y) - min(len(y) // WEEK, 4) * WEEK:].reshape(-1, WEEK)
    ahead = np.arange(h) % WEEK
    return np.array([model, weeks[-1][ahead], weeks.mean(axis=0)[ahead]])


def _method_kernel(h: int, settings: StlSettings):
    cache: dict = {}

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        y = rows["units"].to_numpy(dtype=float)
        errors, chosen = np.full(len(METHODS), np.nan), 0
        if len(y) >= SHORTEST_TRIED:
            cuts = len(y) - WEEK * np.arange(1, TRIALS + 1)
            errors = np.mean([np.abs(forecasts(y[:cut], WEEK, settings, cache) - y[cut:cut + WEEK])
                              for cut in cuts], axis=(0, 2))
            chosen = int(np.argmax(errors - errors.min() <= NEARLY * np.abs(y).mean()))
        return pd.DataFrame({
            "series": rows["series"].iloc[0], "step": np.arange(1, h + 1, dtype=np.int32),
            "day": pd.date_range(rows["day"].iloc[-1], periods=h + 1)[1:].date, "method": METHODS[chosen],
            "forecast": forecasts(y, h, settings, cache)[chosen],
            **{f"{name}_error": error for name, error in zip(METHODS, errors)}})
    return run


def best_method_forecast(loaded: DataFrame, h: int = 10, settings: StlSettings = DEFAULT_STL) -> DataFrame:
    """The next ``h`` days of every regular series by the method that did best on its last weeks.

    Each method forecasts the last four weeks, one at a time, from the days before; the errors are
    mean absolute ones over those 28 days.  Series too short for that take the model and have no
    errors.
    """
    found = regular_series(loaded).groupBy("series").applyInPandas(_method_kernel(h, settings), FORECAST_SCHEMA)
    errors = [f"{name}_error" for name in METHODS]
    return found.withColumns({e: F.nanvl(F.col(e), F.lit(None).cast("double")) for e in errors})
