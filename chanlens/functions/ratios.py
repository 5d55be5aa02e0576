"""Division that never raises and never yields inf or NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(num: Column, den: Column, default: Column | float | None = None) -> Column:
    """``num / den``; a zero divisor gives ``default`` (null when not given), a missing one null."""
    ratio = F.try_divide(num.cast("double"), den.cast("double"))
    if default is None:
        return ratio
    default = default if isinstance(default, Column) else F.lit(float(default))
    return F.when(den == 0, default).otherwise(ratio)
