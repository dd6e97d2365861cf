"""Feature jobs over the time folds: entity features and receipt features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponflow.operators import entity, point_in_time, receipts
from couponflow.operators.folds import FOLDS, TRAIN, time_folds as _time_folds, with_fold_histories
from couponflow.operators.logs import with_imputed_distance
from couponflow.operators.reports import is_timely
from couponflow.plans import inputs


def _train_history(spark, data_dir, imputed: bool = False) -> DataFrame:
    hist = inputs.offline_history(spark, data_dir, TRAIN)
    if imputed:
        # the fill value is the mean distance of the whole log, not of the window
        hist = with_imputed_distance(hist, source=inputs.offline(spark, data_dir))
    return hist


def compact_merchant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact merchant counts and redeemed statistics over the train history."""
    return entity.compact_merchant_features(_train_history(spark, data_dir, imputed=True))


def merchant_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct and first-seen buyers per merchant over the train history."""
    return entity.merchant_buyers(_train_history(spark, data_dir))


def coupon_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redemptions and receipts per coupon over the train history."""
    return entity.coupon_counts(_train_history(spark, data_dir))


def user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, receipts and redemptions per customer over the train history."""
    return entity.user_counts(_train_history(spark, data_dir))


def online_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online purchase and coupon counts per customer over the train history."""
    return entity.online_user_counts(inputs.online_history(spark, data_dir, TRAIN))


def redemption_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global rate and distance statistics of redeemed train-history rows."""
    return entity.redemption_tendency(_train_history(spark, data_dir, imputed=True))


def distance_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent distance of redeemed train-history rows."""
    return entity.distance_mode(_train_history(spark, data_dir))


def merchant_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which merchants turn coupons into sales: nine features over the train history."""
    return entity.merchant_profile(_train_history(spark, data_dir))


def merchant_profile_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine merchant features for all three folds, each over its history.

    Rows are tagged with every fold whose history holds them (a narrow
    explode) and aggregated once by (fold, merchant) - one scan, one shuffle.
    """
    tagged = with_fold_histories(inputs.offline(spark, data_dir), FOLDS)
    return entity.merchant_profile(tagged, keys=("fold", "merchant_id"))


def merchant_profile_by_fold_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merchant features of each fold, gaps filled with the fold's mean and standardised within the fold.

    A feature without two different values in a fold is null throughout it.
    """
    profile = merchant_profile_by_fold(spark, data_dir)
    features = [c for c in profile.columns if c not in ("fold", "merchant_id")]
    value = lambda c: F.col(c).cast("double")
    facts = [F.struct(F.avg(value(c)).alias("mean"), F.min(value(c)).alias("low"), F.max(value(c)).alias("high"), F.stddev_pop(value(c)).alias("spread"), F.count(c).alias("known")).alias(f"_{c}") for c in features]
    stats = profile.groupBy("fold").agg(F.count("*").alias("_rows"), *facts)

    def scaled(c: str):
        s = F.col(f"_{c}")
        # a gap filled with the mean leaves the mean as it is and adds nothing to the squared deviations
        spread = s["spread"] * F.sqrt(s["known"] / F.col("_rows"))
        return F.when(s["low"] < s["high"], F.coalesce((value(c) - s["mean"]) / spread, F.lit(0.0))).alias(c)

    return profile.join(F.broadcast(stats), "fold").select("fold", "merchant_id", *map(scaled, features))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every receipt, past or to be scored, with the history of its customer, shop and coupon before its day."""
    return point_in_time.receipt_histories(inputs.offline(spark, data_dir), inputs.scoring(spark, data_dir))


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirteen customer features over the train history."""
    return entity.user_profile(_train_history(spark, data_dir))


def user_merchant_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine features per customer and merchant over the train history."""
    return entity.user_merchant_profile(_train_history(spark, data_dir))


def user_coupon_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine coupon habits per customer over the whole offline log."""
    return entity.user_coupon_habits(inputs.offline_rated(spark, data_dir))


def row_merchant_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every offline row with its merchant's redemption counts and rate."""
    return entity.row_merchant_rates(inputs.offline(spark, data_dir))


def row_coupon_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every offline row with its coupon's redemptions and rate."""
    return entity.row_coupon_rates(inputs.offline(spark, data_dir))


def _train_labels(spark, data_dir) -> DataFrame:
    return inputs.offline_labels(spark, data_dir, TRAIN)


def receipt_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four receipt counts of each train label-window receipt."""
    return receipts.receipt_counts(_train_labels(spark, data_dir))


def coupon_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts of each label row's coupon in the train label window."""
    return receipts.coupon_popularity(_train_labels(spark, data_dir))


def first_last_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last receipt-day flags in the train label window."""
    return receipts.first_last_flags(_train_labels(spark, data_dir))


def receipt_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days to the previous and next receipt of the same coupon by the customer."""
    return receipts.receipt_gaps(_train_labels(spark, data_dir))


def receipt_date_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt-day lists per customer and coupon in the train label window."""
    return receipts.receipt_date_lists(_train_labels(spark, data_dir))


def days_since_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from the last train-history purchase to each train label receipt."""
    return receipts.days_since_history(
        inputs.offline_labels(spark, data_dir, TRAIN), inputs.offline_history(spark, data_dir, TRAIN, rated=False)
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar columns of every offline row with a valid receipt day."""
    off = inputs.offline(spark, data_dir).filter(F.col("date_received").isNotNull())
    return receipts.calendar_features(off.select("row_id", "date_received")).select(
        "row_id", "date_received", "day_of_week", "day_of_month", "is_weekend",
        *[f"weekday{i}" for i in range(1, 8)],
    )


def redemption_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary and three-way redemption labels of every offline coupon row."""
    off = inputs.offline(spark, data_dir).filter(F.col("coupon_id").isNotNull())
    delay = F.datediff("date_used", "date_received")
    label = (
        F.when(F.col("date_used").isNull(), 0)
        .when(F.coalesce(delay <= 15, F.lit(False)), 1)
        .otherwise(-1)
    )
    return off.select(
        "row_id", "user_id", "coupon_id",
        delay.cast("int").alias("delay"),
        F.when(is_timely(), 1).otherwise(0).alias("target"),
        label.alias("label"),
        F.when(label == -1, 0).otherwise(label).alias("train_label"),
    )


def time_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offline rows in the history and label windows of the three folds."""
    return _time_folds(inputs.offline(spark, data_dir))


def dedupe_offline_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed offline log without repeats: first row_id and the number of copies.

    One aggregation over all typed columns (nulls group together); copies of
    a hot row collapse in the map-side partial aggregate.
    """
    off = inputs.offline(spark, data_dir)
    cols = ["user_id", "merchant_id", "coupon_id", "discount_spec", "distance", "date_received", "date_used"]
    return off.groupBy(*cols).agg(F.min("row_id").alias("row_id"), F.count("*").alias("copies")).select(
        "row_id", *cols, "copies"
    )

