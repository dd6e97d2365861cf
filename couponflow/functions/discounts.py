"""Discount texts.

A spec is either a fraction paid such as ``0.9`` (pay 90 %) or a
spend-and-save pair ``a:b`` (spend at least a, save b).  Surrounding spaces are
ignored and an empty text is missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_spec(c) -> Column:
    """Trimmed spec; empty becomes null."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def is_off(c) -> Column:
    """1 for a spend-and-save spec (contains ':'), else 0, also for null."""
    return F.when(F.coalesce(clean_spec(c).contains(":"), F.lit(False)), 1).otherwise(0)


def _pair_part(c, i: int) -> Column:
    s = clean_spec(c)
    parts = F.split(s, ":")
    part = F.trim(F.get(parts, i))
    ok = s.contains(":") & (F.size(parts) == 2) & part.rlike(r"^[0-9]+$")
    return F.when(ok, part.try_cast("int"))


def spec_threshold(c) -> Column:
    """The ``a`` of ``a:b`` as an integer; null for other specs."""
    return _pair_part(c, 0)


def spec_saving(c) -> Column:
    """The ``b`` of ``a:b`` as an integer; null for other specs."""
    return _pair_part(c, 1)


def discount_rate(c) -> Column:
    """Fraction paid: ``(a-b)/a`` for ``a:b``, the number itself otherwise.

    Null for a missing spec, one that does not parse, or ``a`` = 0.
    """
    s = clean_spec(c)
    a = spec_threshold(c)
    b = spec_saving(c)
    pair_rate = F.try_divide((a - b).cast("double"), a.cast("double"))
    plain = F.when(s.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), s.try_cast("double"))
    return F.when(s.contains(":"), pair_rate).otherwise(plain)


def spec_parses(c) -> Column:
    """True when a present spec parses, null when the spec is missing."""
    s = clean_spec(c)
    return F.when(s.isNotNull(), discount_rate(c).isNotNull() | F.coalesce(spec_threshold(c) == 0, F.lit(False)))
