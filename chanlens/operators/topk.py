"""Top-k rows per group without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    spread_by: str, buckets: int = 64, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k in ``rank_name``.

    Two phases: each group is first cut to its top ``k`` within ``buckets``
    hash slices of ``spread_by`` (so no task holds a whole large group), then
    the at most ``k * buckets`` survivors per group are ranked once more.
    ``order`` must be a total order (end it with a unique column).
    """
    group = list(group)
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(spread_by), F.lit(buckets)))
    first = (sliced
             .withColumn("_r", F.row_number().over(
                 Window.partitionBy(*group, "_slice").orderBy(*order)))
             .where(F.col("_r") <= k).drop("_r", "_slice"))
    return (first
            .withColumn(rank_name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
            .where(F.col(rank_name) <= k))
