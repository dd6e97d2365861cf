"""Evaluation of handed-in score files and score scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponflow.functions import day_to_int
from couponflow.operators import entity
from couponflow.operators.folds import TRAIN, VALIDATION, label_rows
from couponflow.operators.metrics import auc_by_group, minmax_scaled, zscores
from couponflow.operators.reports import is_timely
from couponflow.plans import inputs
from couponflow.session import output_dir

KEYS = ["user_id", "coupon_id", "date_received"]


def validation_receipts(typed_offline: DataFrame) -> DataFrame:
    """One row per validation receipt key with its label (1 if any row was timely)."""
    return (
        label_rows(typed_offline, VALIDATION)
        .groupBy("user_id", "coupon_id", day_to_int("date_received").alias("date_received"))
        .agg(F.max(F.when(is_timely(), 1).otherwise(0)).alias("label"))
    )


def checked_submission(subs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Every submission line with its receipt label (if any) and why it is invalid (if so)."""
    per_key = subs.groupBy(*KEYS).agg(F.count("*").alias("_lines"))
    j = subs.join(per_key, KEYS).join(receipts, KEYS, "left")
    reason = (
        F.when(F.col("score").isNull(), F.lit("null score"))
        .when(F.col("_lines") > 1, F.lit("repeated key"))
        .when(F.col("label").isNull(), F.lit("no matching receipt"))
    )
    return j.withColumn("reason", reason)


def grouped_auc_of(subs: DataFrame, typed_offline: DataFrame) -> DataFrame:
    """Per-coupon AUC of the valid lines of ``subs`` against validation outcomes."""
    checked = checked_submission(subs, validation_receipts(typed_offline))
    valid = checked.filter(F.col("reason").isNull())
    return auc_by_group(valid, ["coupon_id"], "label", "score").filter(F.col("auc").isNotNull())


def grouped_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-coupon AUC of the handed-in scores against validation outcomes."""
    return grouped_auc_of(inputs.submissions(spark, data_dir), inputs.offline_labels(spark, data_dir, VALIDATION))


def sorted_prediction_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores scaled to 0 to 1, written without a header in coupon and score order, and read back.

    Null and non-finite scores are empty and come last in their coupon. The sort cuts the lines into
    ranges, one part file each, so the files are in order by name and no task holds them all.
    """
    out = f"{output_dir(spark, 'sorted_prediction_file', data_dir)}/predictions"
    finite = F.when(F.abs("score") < float("inf"), F.col("score"))
    scaled = minmax_scaled(inputs.submissions(spark, data_dir).withColumn("score", finite), "score", "score")
    lines = scaled.select(*KEYS, "score")
    lines.orderBy("coupon_id", F.col("score").asc_nulls_last()).write.mode("overwrite").option("header", False).csv(out)
    return spark.read.schema(lines.schema).csv(out)


def submission_grouped_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a score file (quarantining invalid lines) and report its mean per-coupon AUC."""
    subs = inputs.submissions(spark, data_dir)
    receipts = validation_receipts(inputs.offline_labels(spark, data_dir, VALIDATION))
    checked = checked_submission(subs, receipts)
    out = output_dir(spark, "submission_grouped_auc", data_dir)
    checked.filter(F.col("reason").isNotNull()).select(*KEYS, "score", "reason").write.mode("overwrite").parquet(
        f"{out}/quarantine"
    )
    valid = checked.filter(F.col("reason").isNull())
    per_coupon = auc_by_group(valid, ["coupon_id"], "label", "score").filter(F.col("auc").isNotNull())
    key_stats = subs.groupBy(*KEYS).agg(F.count("*").alias("n"), F.count("score").alias("scored")).join(
        receipts.select(*KEYS, F.lit(True).alias("_match")), KEYS, "left"
    )
    counts = key_stats.agg(
        F.sum("n").alias("lines"),
        F.count_if(F.col("_match").isNull()).alias("unmatched_keys"),
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
    )
    valid_keys = valid.select(*KEYS).distinct()
    missing = receipts.join(valid_keys, KEYS, "left_anti").select(F.count("*")).scalar()
    auc = per_coupon.select(F.struct(F.count("*").alias("c"), F.avg("auc").alias("m")).alias("a")).scalar()
    return counts.select(
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        valid.select(F.count("*")).scalar().alias("valid_lines"),
        F.col("unmatched_keys").cast("bigint").alias("unmatched_keys"),
        F.col("repeated_keys").cast("bigint").alias("repeated_keys"),
        missing.alias("missing_keys"),
        auc["c"].alias("coupons"),
        auc["m"].alias("mean_auc"),
    )


def minmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every submission line with its score rescaled to [0, 1] over the file."""
    return minmax_scaled(inputs.submissions(spark, data_dir), "score", "scaled")


def zscore_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four compact merchant counts, standardised across merchants."""
    hist = inputs.offline_history(spark, data_dir, TRAIN).withColumn("distance_filled", F.col("distance"))
    m = entity.compact_merchant_features(hist).select("merchant_id", "buy_num", "user_num", "ps_num", "ss_num")
    cols = ["buy_num", "user_num", "ps_num", "ss_num"]
    return zscores(m, cols, suffix="_z").select("merchant_id", *[c + "_z" for c in cols])
