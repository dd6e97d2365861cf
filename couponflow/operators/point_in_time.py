"""What was known before a day: running counts per key, and purchases that follow a receipt.

Rows are first counted by key and day. Everything after that works on days, so a shop with very many
rows costs no more than the days on which it has any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from couponflow.functions import safe_ratio
from couponflow.operators.folds import HORIZON_DAYS
from couponflow.operators.logs import is_plain, is_purchase, is_received, is_unredeemed

#: Feature prefix, key columns, and whether purchases without coupon can belong to the key.
KEYS = (("user", ["user_id"], True), ("merchant", ["merchant_id"], True), ("coupon", ["coupon_id"], False), ("pair", ["user_id", "merchant_id"], True))
_COUNTS = ["received", "redeemed", "bought"]


def daily_events(offline: DataFrame) -> DataFrame:
    """One row per thing that a log row tells, on the day when it is known: a coupon received, a coupon
    redeemed (known once both days have passed), a purchase."""
    received = is_received() & F.col("date_received").isNotNull()
    tell = lambda when, day, name: F.when(when, F.struct(F.col(day).alias("day") if isinstance(day, str) else day.alias("day"), *(F.lit(int(c == name)).alias(c) for c in _COUNTS)))
    events = F.array(
        tell(received, "date_received", "received"),
        tell(received & is_purchase(), F.greatest("date_received", "date_used"), "redeemed"),
        tell(is_purchase(), "date_used", "bought"),
    )
    return offline.select("user_id", "merchant_id", "coupon_id", F.explode(F.array_compact(events)).alias("e")).select("user_id", "merchant_id", "coupon_id", "e.*")


def known_before(events: DataFrame, receipts: DataFrame, keys: list[str], prefix: str, bought: bool) -> DataFrame:
    """Per key and receipt day: counts of all earlier days, and redemptions per coupon received.

    The receipts' own days take part with counts of 0, so a receipt finds its day by equality.
    """
    asked = receipts.select(*keys, F.col("date_received").alias("day"), *(F.lit(0).alias(c) for c in _COUNTS))
    daily = events.select(*keys, "day", *_COUNTS).unionByName(asked).groupBy(*keys, "day").agg(*(F.sum(c).alias(c) for c in _COUNTS))
    earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    counts = daily.select(*keys, F.col("day").alias("date_received"), *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{prefix}_{c}") for c in _COUNTS))
    rated = counts.withColumn(f"{prefix}_redeem_rate", safe_ratio(f"{prefix}_redeemed", f"{prefix}_received"))
    return rated if bought else rated.drop(f"{prefix}_bought")


def receipt_histories(offline: DataFrame, scoring: DataFrame) -> DataFrame:
    """Every receipt of both logs with what was known of its customer, shop, coupon and their pair before its day."""
    columns = ["row_id", "user_id", "merchant_id", "coupon_id", "date_received"]
    receipts = offline.select(F.lit("offline").alias("log"), *columns).unionByName(scoring.select(F.lit("scoring").alias("log"), *columns))
    receipts = receipts.where("coupon_id IS NOT NULL AND date_received IS NOT NULL")
    out, events = receipts, daily_events(offline)
    for prefix, keys, bought in KEYS:
        own = events.where(" AND ".join(f"{k} IS NOT NULL" for k in keys))
        out = out.join(known_before(own, receipts, keys, prefix, bought), [*keys, "date_received"])
    features = [f"{prefix}_{c}" for prefix, _, bought in KEYS for c in (*_COUNTS[: 3 if bought else 2], "redeem_rate")]
    return out.select("log", *columns, *features)


def purchases_after_unused(offline: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """Per shop: coupons let lie, and how often the customer still bought there without one within ``days`` days.

    Receipts and purchases are counted by customer, shop and day; a window over days finds the first
    purchase, so no receipt meets a purchase in a join.
    """
    unused = is_unredeemed() & F.col("date_received").isNotNull()
    day = F.when(unused, F.col("date_received")).when(is_plain(), F.col("date_used")).alias("day")
    daily = offline.where(unused | is_plain()).groupBy("user_id", "merchant_id", day).agg(F.count_if(unused).alias("unused"), F.count_if(is_plain()).alias("bought"))
    number = F.unix_date("day")
    ahead = Window.partitionBy("user_id", "merchant_id").orderBy(number).rangeBetween(Window.currentRow, days)
    waited = F.min(F.when(F.col("bought") > 0, number)).over(ahead) - number
    followed = F.when(F.col("waited").isNotNull(), F.col("unused")).otherwise(0)
    return (
        daily.withColumn("waited", waited).where("unused > 0").groupBy("merchant_id")
        .agg(F.sum("unused").alias("unused"), F.sum(followed).alias("bought_anyway"), F.sum(F.col("waited") * F.col("unused")).alias("_days"))
        .select("merchant_id", "unused", "bought_anyway", safe_ratio("bought_anyway", "unused").alias("bought_anyway_share"), safe_ratio("_days", "bought_anyway").alias("mean_days"))
    )


def value_drift(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """How far the values of each column in ``after`` differ from those in ``before``.

    ``shift`` is half the sum of the differences between the shares of all values: 0 for equal
    distributions, 1 for disjoint ones. ``new_values`` and ``new_share`` tell of values that only
    ``after`` has. Null is a value like others. Shares are null if a side has no rows.
    """
    values = F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in columns))
    side = lambda df, old, new: df.select(F.explode(values).alias("v"), F.lit(old).alias("old"), F.lit(new).alias("new")).select("v.*", "old", "new")
    counts = side(before, 1, 0).unionByName(side(after, 0, 1)).groupBy("feature", "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    fresh = F.col("old") == 0
    old, new = F.sum("old"), F.sum("new")
    totals = counts.groupBy("feature").agg(old.alias("all_old"), new.alias("all_new"))
    shares = counts.join(F.broadcast(totals), "feature").groupBy("feature").agg(
        F.when((F.min("all_old") > 0) & (F.min("all_new") > 0), F.sum(F.abs(F.try_divide("old", "all_old") - F.try_divide("new", "all_new"))) / 2).alias("shift"),
        F.count_if(fresh).alias("new_values"),
        F.when(F.min("all_old") > 0, F.try_divide(F.sum(F.when(fresh, F.col("new")).otherwise(0)), F.min("all_new"))).alias("new_share"),
    )
    names = before.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return names.join(shares, "feature", "left").select("feature", "shift", F.coalesce("new_values", F.lit(0)).alias("new_values"), "new_share")
