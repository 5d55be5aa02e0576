"""Join helpers for keys that may be null (a null key matches a null key)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str],
              how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` with null-safe equality, keeping one copy of each key.

    ``<=>`` keys stay equi-join keys, so Spark still plans a hash or
    sort-merge join (or a broadcast one when a side is proven small).
    """
    keys = list(keys)
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    joined = left.join(renamed, cond, how)
    if how in ("full", "outer", "full_outer", "fullouter", "right", "right_outer"):
        joined = joined.select(
            *[F.coalesce(left[k], renamed[f"__r_{k}"]).alias(k) for k in keys],
            *[c for c in left.columns if c not in keys],
            *[c for c in right.columns if c not in keys])
        return joined
    return joined.drop(*[f"__r_{k}" for k in keys])
