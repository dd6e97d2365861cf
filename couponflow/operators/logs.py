"""Typed views of the landed logs and the row classes used throughout.

Row classes of the offline log:

* received   - a coupon was handed out (``coupon_id`` present)
* purchase   - a purchase day is present
* redeemed   - received and purchased, at any delay
* unredeemed - received, no purchase
* plain      - purchase without a coupon
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponflow.functions import clean_spec, discount_rate, parse_day


def typed_offline(raw: DataFrame) -> DataFrame:
    """Offline log with real dates and a trimmed spec; ids and distance as landed."""
    return raw.select(
        "row_id",
        "user_id",
        "merchant_id",
        "coupon_id",
        clean_spec("discount_spec").alias("discount_spec"),
        "distance",
        parse_day("date_received").alias("date_received"),
        parse_day("date_used").alias("date_used"),
    )


def typed_scoring(raw: DataFrame) -> DataFrame:
    """Scoring log with a real receipt date and a trimmed spec."""
    return raw.select(
        "row_id",
        "user_id",
        "merchant_id",
        "coupon_id",
        clean_spec("discount_spec").alias("discount_spec"),
        "distance",
        parse_day("date_received").alias("date_received"),
    )


def typed_online(raw: DataFrame) -> DataFrame:
    """Online log: coupon and spec stay trimmed text (``fixed`` is a value)."""
    return raw.select(
        "row_id",
        "user_id",
        "merchant_id",
        "action",
        clean_spec("coupon_id").alias("coupon_id"),
        clean_spec("discount_spec").alias("discount_spec"),
        parse_day("date_received").alias("date_received"),
        parse_day("date_used").alias("date_used"),
    )


def is_received() -> Column:
    return F.col("coupon_id").isNotNull()


def is_purchase() -> Column:
    return F.col("date_used").isNotNull()


def is_redeemed() -> Column:
    return is_received() & is_purchase()


def is_unredeemed() -> Column:
    return is_received() & F.col("date_used").isNull()


def is_plain() -> Column:
    return F.col("coupon_id").isNull() & is_purchase()


def with_rate(df: DataFrame) -> DataFrame:
    """Adds ``rate``, the fraction paid of the row's spec."""
    return df.withColumn("rate", discount_rate("discount_spec"))


def mean_distance(df: DataFrame) -> Column:
    """Scalar subquery: mean non-null distance of ``df``, rounded half to even."""
    return df.select(F.bround(F.avg("distance"), 0).cast("int")).scalar()


def with_imputed_distance(df: DataFrame, source: DataFrame | None = None, name: str = "distance_filled") -> DataFrame:
    """Adds ``name``: distance, or the rounded mean distance of ``source`` when null.

    The mean is one value computed once for the whole table (a scalar
    subquery), never a per-row driver round trip.
    """
    src = df if source is None else source
    return df.withColumn(name, F.coalesce(F.col("distance"), mean_distance(src)))
