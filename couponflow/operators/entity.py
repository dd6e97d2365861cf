"""Per-entity features: one conditional ``groupBy().agg()`` per key.

Every feature of one key is computed in a single aggregation (partial
aggregation on the map side keeps hot merchants and customers cheap), and
features reach log rows through one equi-join on the key, never through a
window over the raw log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponflow.functions import safe_ratio, zero_to_null
from couponflow.operators.logs import (
    is_plain,
    is_purchase,
    is_received,
    is_redeemed,
)
from couponflow.session import pin


def _count_if(pred):
    return F.count_if(F.coalesce(pred, F.lit(False)))


def compact_merchant_features(hist: DataFrame) -> DataFrame:
    """Merchant counts and redeemed-row statistics of the compact feature set.

    ``hist`` needs ``rate`` and ``distance_filled``.  Counts are null instead
    of 0; the distance mean is rounded half to even.
    """
    red = is_redeemed()
    return hist.groupBy("merchant_id").agg(
        zero_to_null(_count_if(is_purchase())).alias("buy_num"),
        zero_to_null(F.count_distinct(F.when(is_purchase(), F.col("user_id")))).alias("user_num"),
        zero_to_null(_count_if(red)).alias("ps_num"),
        zero_to_null(_count_if(is_received())).alias("ss_num"),
        F.avg(F.when(red, F.col("rate"))).alias("ps_discount_mean"),
        F.min(F.when(red, F.col("rate"))).alias("ps_discount_min"),
        F.max(F.when(red, F.col("rate"))).alias("ps_discount_max"),
        F.bround(F.avg(F.when(red, F.col("distance_filled"))), 0).cast("int").alias("ps_distance_mean"),
        F.min(F.when(red, F.col("distance_filled"))).alias("ps_distance_min"),
        F.max(F.when(red, F.col("distance_filled"))).alias("ps_distance_max"),
    )


def merchant_buyers(hist: DataFrame) -> DataFrame:
    """Distinct buyers per merchant, and buyers whose first purchase row is there.

    "First" is the purchase row with the smallest ``row_id`` (file order).
    Each buyer is reduced to that one merchant with ``min_by`` in a partial
    aggregation, so a hot customer costs one row per map task.
    """
    purchases = hist.filter(is_purchase())
    merchants = hist.groupBy("merchant_id").agg(
        zero_to_null(F.count_distinct(F.when(is_purchase(), F.col("user_id")))).alias("buyers")
    )
    first = (
        purchases.groupBy("user_id")
        .agg(F.min_by("merchant_id", "row_id").alias("merchant_id"))
        .groupBy("merchant_id")
        .agg(F.count("*").alias("first_buyers"))
    )
    return merchants.join(first, "merchant_id", "left").select(
        "merchant_id", "buyers", zero_to_null(F.col("first_buyers")).alias("first_buyers")
    )


def coupon_counts(hist: DataFrame) -> DataFrame:
    """Redemptions and receipts per coupon (null instead of 0)."""
    return (
        hist.filter(is_received())
        .groupBy("coupon_id")
        .agg(
            zero_to_null(_count_if(is_redeemed())).alias("used_num"),
            zero_to_null(F.count("*")).alias("ss_num"),
        )
    )


def user_counts(hist: DataFrame) -> DataFrame:
    """Purchases, receipts and redemptions per customer (null instead of 0)."""
    return hist.groupBy("user_id").agg(
        zero_to_null(_count_if(is_purchase())).alias("buy_num"),
        zero_to_null(_count_if(is_received())).alias("received_num"),
        zero_to_null(_count_if(is_redeemed())).alias("ps_num"),
    )


def online_user_counts(online_hist: DataFrame) -> DataFrame:
    """Online purchases, coupon purchases and coupon receipts per customer."""
    return online_hist.groupBy("user_id").agg(
        zero_to_null(_count_if(is_purchase())).alias("buy_online"),
        zero_to_null(_count_if(is_redeemed())).alias("ps_online"),
        zero_to_null(_count_if(is_received())).alias("received_online"),
    )


def redemption_tendency(hist: DataFrame) -> DataFrame:
    """One row of global rate and distance statistics over redeemed rows.

    ``hist`` needs ``rate`` and ``distance_filled``.  Medians are exact; the
    exact median keeps one counter per distinct value, which stays small for
    rates and distance classes.
    """
    red = hist.filter(is_redeemed())
    return red.agg(
        F.avg("rate").alias("rate_mean"),
        F.min("rate").alias("rate_min"),
        F.max("rate").alias("rate_max"),
        F.median("rate").alias("rate_median"),
        F.bround(F.avg("distance_filled"), 0).alias("distance_mean"),
        F.min("distance_filled").alias("distance_min"),
        F.max("distance_filled").alias("distance_max"),
        F.median("distance_filled").alias("distance_median"),
    )


def distance_mode(hist: DataFrame) -> DataFrame:
    """Most frequent raw distance among redeemed rows; smallest on ties."""
    return (
        hist.filter(is_redeemed() & F.col("distance").isNotNull())
        .groupBy("distance")
        .agg(F.count("*").alias("mode_rows"))
        .orderBy(F.desc("mode_rows"), F.asc("distance"))
        .limit(1)
        .select(F.col("distance").alias("distance_mode"), "mode_rows")
    )


def _distance_stats(prefix: str):
    red_dist = F.when(is_redeemed(), F.col("distance"))
    return [
        F.min(red_dist).alias(f"{prefix}_min_distance"),
        F.max(red_dist).alias(f"{prefix}_max_distance"),
        F.avg(red_dist).alias(f"{prefix}_mean_distance"),
        F.median(red_dist).alias(f"{prefix}_median_distance"),
    ]


def merchant_profile(hist: DataFrame, keys=("merchant_id",)) -> DataFrame:
    """Nine merchant features: counts, redeemed distances and two rates."""
    agg = hist.groupBy(*keys).agg(
        zero_to_null(_count_if(is_purchase())).alias("total_sales"),
        _count_if(is_redeemed()).alias("sales_use_coupon"),
        _count_if(is_received()).alias("total_coupon"),
        *_distance_stats("merchant"),
    )
    return agg.select(
        *keys,
        "total_sales",
        "sales_use_coupon",
        "total_coupon",
        "merchant_min_distance",
        "merchant_max_distance",
        "merchant_mean_distance",
        "merchant_median_distance",
        safe_ratio("sales_use_coupon", "total_coupon").alias("merchant_coupon_transfer_rate"),
        safe_ratio("sales_use_coupon", "total_sales").alias("coupon_rate"),
    )


def user_profile(hist: DataFrame) -> DataFrame:
    """Thirteen customer features over a history window."""
    both_days = F.col("date_used").isNotNull() & F.col("date_received").isNotNull()
    gap = F.when(both_days, F.datediff("date_used", "date_received"))
    agg = hist.groupBy("user_id").agg(
        F.count_distinct(F.when(is_purchase(), F.col("merchant_id"))).alias("count_merchant"),
        *_distance_stats("user"),
        _count_if(is_redeemed()).alias("buy_use_coupon"),
        _count_if(is_purchase()).alias("buy_total"),
        _count_if(is_received()).alias("coupon_received"),
        F.avg(gap).alias("avg_user_date_datereceived_gap"),
        F.min(gap).alias("min_user_date_datereceived_gap"),
        F.max(gap).alias("max_user_date_datereceived_gap"),
    )
    return agg.withColumns(
        {
            "buy_use_coupon_rate": safe_ratio("buy_use_coupon", "buy_total"),
            "user_coupon_transfer_rate": safe_ratio("buy_use_coupon", "coupon_received"),
        }
    )


def user_merchant_profile(hist: DataFrame) -> DataFrame:
    """Nine features per (customer, merchant) pair."""
    both_days = F.col("date_used").isNotNull() & F.col("date_received").isNotNull()
    p = "user_merchant_"
    agg = hist.groupBy("user_id", "merchant_id").agg(
        zero_to_null(_count_if(is_purchase())).alias(p + "buy_total"),
        zero_to_null(_count_if(is_received())).alias(p + "received"),
        F.count("*").alias(p + "any"),
        _count_if(both_days).alias(p + "buy_use_coupon"),
        _count_if(is_plain()).alias(p + "buy_common"),
    )
    return agg.withColumns(
        {
            p + "coupon_transfer_rate": safe_ratio(p + "buy_use_coupon", p + "received"),
            p + "coupon_buy_rate": safe_ratio(p + "buy_use_coupon", p + "buy_total"),
            p + "rate": safe_ratio(p + "buy_total", p + "any"),
            p + "common_buy_rate": safe_ratio(p + "buy_common", p + "buy_total"),
        }
    )


def user_coupon_habits(typed: DataFrame) -> DataFrame:
    """Nine coupon habits per customer over a whole log (needs ``rate``)."""
    rec = is_received()
    agg = typed.groupBy("user_id").agg(
        zero_to_null(_count_if(rec)).alias("received_num"),
        zero_to_null(_count_if(is_redeemed())).alias("redeemed_num"),
        zero_to_null(_count_if(is_unredeemed_expr())).alias("unredeemed_num"),
        F.avg(F.when(rec, F.col("rate"))).alias("rate_mean"),
        F.avg(F.when(rec, F.col("distance"))).alias("distance_mean"),
        zero_to_null(F.count_distinct(F.when(is_redeemed(), F.col("merchant_id")))).alias("redeem_merchants"),
        zero_to_null(F.count_distinct(F.when(rec, F.col("merchant_id")))).alias("receive_merchants"),
    )
    return agg.select(
        "user_id",
        "received_num",
        "redeemed_num",
        "unredeemed_num",
        safe_ratio("redeemed_num", "received_num").alias("redeem_rate"),
        "rate_mean",
        "distance_mean",
        "redeem_merchants",
        "receive_merchants",
        safe_ratio("redeem_merchants", "receive_merchants").alias("merchant_rate"),
    )


def is_unredeemed_expr():
    return is_received() & F.col("date_used").isNull()


def row_merchant_rates(typed: DataFrame) -> DataFrame:
    """Each log row with its merchant's redemptions, purchases and redemption rate.

    Aggregated per merchant first, then joined back on the key.  The aggregate
    is stored before the join, which lets AQE split the hot merchant's rows.
    """
    per_merchant = typed.groupBy("merchant_id").agg(
        zero_to_null(_count_if(is_redeemed())).alias("merchant_redeemed"),
        zero_to_null(_count_if(is_purchase())).alias("merchant_purchases"),
        _count_if(is_received()).alias("_received"),
    )
    return typed.select("row_id", "merchant_id").join(pin(per_merchant), "merchant_id", "left").select(
        "row_id",
        "merchant_id",
        "merchant_redeemed",
        "merchant_purchases",
        safe_ratio("merchant_redeemed", "_received").alias("merchant_redeem_rate"),
    )


def row_coupon_rates(typed: DataFrame) -> DataFrame:
    """Each log row with its coupon's redemptions and redemptions per receipt.

    Rows without a coupon are kept with nulls; they bypass the join, as they
    would all meet in one task.
    """
    per_coupon = (
        typed.filter(is_received())
        .groupBy("coupon_id")
        .agg(
            zero_to_null(_count_if(is_redeemed())).alias("coupon_used"),
            F.count("*").alias("_received"),
        )
    )
    rows = typed.select("row_id", "coupon_id")
    rated = rows.filter("coupon_id IS NOT NULL").join(pin(per_coupon), "coupon_id", "left").select(
        "row_id",
        "coupon_id",
        "coupon_used",
        safe_ratio("coupon_used", "_received").alias("coupon_used_rate"),
    )
    bare = rows.filter("coupon_id IS NULL")
    return rated.unionByName(bare, allowMissingColumns=True)
