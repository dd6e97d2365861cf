"""Day texts of the logs.

Days land as ``yyyyMMdd`` text.  A missing day may be a SQL null, the text
``null`` or the empty string; anything that is not an existing calendar day is
treated as missing too (and reported by the load jobs).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that stand for "no day" in the landed files.
MISSING_DAY_TEXTS = ("null", "")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c) -> Column:
    """``yyyyMMdd`` text (or number) to a DateType; null unless an existing day."""
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def day_text_state(c) -> Column:
    """'ok', 'missing' or 'invalid' for a raw day text."""
    raw = _col(c).cast("string")
    text = F.trim(raw)
    return (
        F.when(raw.isNull() | text.isin(*MISSING_DAY_TEXTS), F.lit("missing"))
        .when(parse_day(raw).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("invalid"))
    )


def day_to_int(c) -> Column:
    """A DateType back to the integer ``yyyyMMdd``."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
