"""Numeric helpers with the null rules of the feature tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num, den) -> Column:
    """``num / den`` as double; null when either side is null or ``den`` is 0."""
    return F.try_divide(_col(num).cast("double"), F.nullif(_col(den), F.lit(0)).cast("double"))


def zero_to_null(c) -> Column:
    """A count of 0 becomes null (a left join to a filtered group finds nothing)."""
    return F.nullif(_col(c), F.lit(0))
