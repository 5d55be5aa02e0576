"""What orders do after spend: correlation at a delay, and orders gained by channel.

Both work on complete daily calendars, one row per product line and day, so a day without
spend or orders counts as 0.  They are as long as the days that the exports span.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def daily_orders(attributed: DataFrame) -> DataFrame:
    """Distinct orders per line and day, from the first to the last day that has one.

    Each day with orders also gives the empty days up to the next, so the rows are read once.
    """
    counted = (attributed.where(F.col("day").isNotNull() & F.col("order_id").isNotNull())
               .groupBy("vertical", "day").agg(F.count_distinct("order_id").alias("orders")))
    following = F.lead("day").over(Window.partitionBy("vertical").orderBy("day"))
    last_empty = F.coalesce(F.date_sub(following, 1), F.col("day"))
    filled = (counted.withColumn("last_empty", last_empty)
              .select("vertical", "day", "orders",
                      F.explode(F.sequence("day", "last_empty")).alias("date")))
    return filled.select("vertical", F.col("date").alias("day"),
                         F.when(F.col("date") == F.col("day"), F.col("orders")).otherwise(0).alias("orders"))


def daily_spend(timeline: DataFrame, spend: DataFrame) -> DataFrame:
    """The timeline once per channel that its line spent on: ``spend`` is 0 on other days.

    ``spend`` holds vertical, channel, day and cost; rows outside the timeline are ignored.
    """
    costs = spend.groupBy("vertical", "channel", "day").agg(F.sum("cost").cast("double").alias("spend"))
    channels = spend.select("vertical", "channel").distinct()
    days_spent = F.count("spend").over(Window.partitionBy("vertical", "channel"))
    return (timeline.join(channels, "vertical").join(costs, ["vertical", "channel", "day"], "left")
            .withColumn("days_spent", days_spent).where("days_spent > 0").drop("days_spent")
            .withColumn("spend", F.coalesce("spend", F.lit(0.0))))


def correlation_by_lag(orders: DataFrame, spend: DataFrame, longest: int = 14) -> DataFrame:
    """Correlation of a day's spend with the orders 0 to ``longest`` days later.

    Later orders stand beside each day as columns, so that one aggregate gives every lag.  The
    correlation is null where either side never changes or fewer than three days pair up.
    """
    ahead = Window.partitionBy("vertical").orderBy("day")
    later = {f"after_{lag}": F.lead("orders", lag).over(ahead) for lag in range(longest + 1)}
    paired = daily_spend(orders.withColumns(later), spend)

    def at(lag: int) -> Column:
        after = F.col(f"after_{lag}")
        before = F.when(after.isNotNull(), F.col("spend"))
        enough = ((F.count(after) >= 3) & (F.min(after) < F.max(after))
                  & (F.min(before) < F.max(before)))
        # Spark's own corr fails on a side that never changes.
        correlation = F.try_divide(F.covar_pop(before, after), F.stddev_pop(before) * F.stddev_pop(after))
        return F.struct(F.lit(lag).alias("lag"), F.count(after).alias("days"),
                        F.when(enough, correlation).alias("correlation"))

    lags = F.array(*[at(lag) for lag in range(longest + 1)])
    return (paired.groupBy("vertical", "channel").agg(lags.alias("lags"))
            .select("vertical", "channel", F.inline("lags")))


RESPONSE_SCHEMA = ("vertical string, channel string, spend double, orders_gained double, "
                   "std_error double, cost_per_order double")


def carried(spend: np.ndarray, carry: float) -> np.ndarray:
    """Each day's spend plus ``carry`` times what was at work the day before."""
    at_work = np.zeros(len(spend))
    for day, amount in enumerate(spend):
        at_work[day] = amount + (carry * at_work[day - 1] if day else 0.0)
    return at_work


def least_squares(columns: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients of ``target`` on ``columns`` and their standard errors.

    A coefficient that the data leave open, because its column is a mix of others, is NaN.
    Standard errors are NaN when the fit uses up all rows.
    """
    size = np.linalg.norm(columns, axis=0)
    size[size == 0] = 1.0
    left, values, right = np.linalg.svd(columns / size, full_matrices=False)
    # With fewer rows than columns the directions no row speaks about are missing from ``right``.
    solid = values > values.max() * max(columns.shape) * np.finfo(float).eps
    seen = right[solid]
    weights = seen.T / values[solid]
    fitted = weights @ (left[:, solid].T @ target)
    rest = target - columns / size @ fitted
    free = len(target) - solid.sum()
    variance = rest @ rest / free if free > 0 else np.nan
    fitted[(seen ** 2).sum(axis=0) < 1 - 1e-8] = np.nan
    return fitted / size, np.sqrt(variance * (weights ** 2).sum(axis=1)) / size


def _response_kernel(carry: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        spend = rows.pivot(index="day", columns="channel", values="spend").sort_index()
        spend = spend.loc[:, (spend != 0).any()]
        orders = rows.drop_duplicates("day").set_index("day")["orders"].sort_index()
        days = pd.to_datetime(orders.index)
        weekdays = days.dayofweek.to_numpy()[:, None] == np.unique(days.dayofweek)
        number = np.arange(len(days)) - (len(days) - 1) / 2
        at_work = np.array([carried(spend[c].to_numpy(), carry) for c in spend]).reshape(-1, len(days)).T
        b, error = least_squares(np.column_stack([weekdays, number, at_work]).astype(float),
                                 orders.to_numpy(dtype=float))
        first = weekdays.shape[1] + 1
        total = at_work.sum(axis=0)
        gained, error = b[first:] * total, error[first:] * np.abs(total)
        error[np.isnan(gained)] = np.nan
        spent = spend.sum().to_numpy()
        with np.errstate(divide="ignore", invalid="ignore"):
            cost = np.where(gained > 0, spent / gained, np.nan)
        return pd.DataFrame({"vertical": rows["vertical"].iloc[0], "channel": spend.columns,
                             "spend": spent, "orders_gained": gained, "std_error": error,
                             "cost_per_order": cost})
    return run


def orders_gained(orders: DataFrame, spend: DataFrame, carry: float = 0.5) -> DataFrame:
    """How many orders each channel's spend brought, by least squares per product line.

    Daily orders are explained by the weekday, a steady trend and each channel's spend, of which
    ``carry`` works on the day after.  One task fits one line over its calendar.  Where channels
    always spend together their shares cannot be told apart and are null.
    """
    fitted = (daily_spend(orders, spend).groupBy("vertical")
              .applyInPandas(_response_kernel(carry), RESPONSE_SCHEMA))
    numbers = [F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c)
               for c in ("orders_gained", "std_error", "cost_per_order")]
    return fitted.select("vertical", "channel", "spend", *numbers)
