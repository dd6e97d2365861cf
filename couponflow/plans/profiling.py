"""Profiling jobs: summaries, rates and the tables behind exploration charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponflow.operators import point_in_time, reports
from couponflow.operators.folds import TRAIN, VALIDATION, label_rows
from couponflow.plans import inputs
from couponflow.sources import read_table


def log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counts of the scoring log."""
    return reports.log_summary(inputs.scoring(spark, data_dir))


def approx_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counts of the offline log with estimated distinct keys."""
    return reports.approx_log_summary(inputs.offline(spark, data_dir))


def online_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counts of the online log."""
    return reports.online_log_summary(inputs.online(spark, data_dir))


def null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values per column of the offline log."""
    return reports.null_rates(read_table(spark, data_dir, "offline_log"))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redeemed, plain, unredeemed and other rows of the offline log."""
    return reports.class_counts(inputs.offline(spark, data_dir))


def receipt_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online customers by number of coupon rows: 0, 1, 2, 3+."""
    return reports.receipt_frequency(inputs.online(spark, data_dir))


def discount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histogram of the fraction paid in the scoring log."""
    return reports.discount_histogram(inputs.scoring(spark, data_dir))


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histogram of distance in the scoring log."""
    return reports.distance_histogram(inputs.scoring(spark, data_dir))


def discount_kind_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend-and-save against percentage coupons in the scoring log."""
    return reports.discount_kind_share(inputs.scoring(spark, data_dir))


def daily_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coupon receipts per day of the offline log."""
    return reports.daily_receipts(inputs.offline(spark, data_dir))


def weekday_weekend_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean receipts per observed weekday and weekend day of the scoring log."""
    return reports.weekday_weekend_mean(inputs.scoring(spark, data_dir))


def daily_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timely redemptions per purchase day of the offline log."""
    return reports.daily_redemptions(inputs.offline(spark, data_dir))


def daily_receipt_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts per timely redemption on each redemption day."""
    return reports.daily_receipt_ratio(inputs.offline(spark, data_dir))


def top_merchant_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts of the 20 largest merchants of the scoring log against the rest."""
    return reports.top_merchant_share(inputs.scoring(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact description of distance, rate and delay in the offline log."""
    return reports.describe_columns(inputs.offline(spark, data_dir))


def approx_describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same description with approximate quartiles."""
    return reports.describe_columns(inputs.offline(spark, data_dir), approx=True)


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box-plot statistics of every coordinate of every point set."""
    return reports.box_statistics(inputs.points(spark, data_dir))


def approx_box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics with approximate quartiles."""
    return reports.box_statistics(inputs.points(spark, data_dir), approx=True)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five offline rows in file order, as landed."""
    return reports.preview_rows(read_table(spark, data_dir, "offline_log"))


def discount_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct discount text of the offline and scoring logs, parsed."""
    return reports.discount_parse(inputs.offline(spark, data_dir), inputs.scoring(spark, data_dir))


def scoring_log_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole exploration of the scoring log as one long table.

    Sections: summary, receipt frequency per customer, top-merchant share,
    discount and distance histograms, coupon kinds, daily receipts and
    weekday/weekend means.  Each row is (section, key, metric, value) so the
    chart tables of different shapes stack into one result.
    """
    s = inputs.scoring(spark, data_dir)
    per_user = s.groupBy("user_id").agg(F.count("coupon_id").alias("c"))
    freq = per_user.agg(
        F.count_if(F.col("c") == 1).alias("b1"),
        F.count_if(F.col("c") == 2).alias("b2"),
        F.count_if(F.col("c") >= 3).alias("b3"),
    ).selectExpr("stack(3, '1', b1, '2', b2, '3+', b3) as (key, value)")

    def longform(df: DataFrame, section: str, key: str, metrics: list[str]) -> DataFrame:
        stack = ", ".join(f"'{m}', cast({m} as double)" for m in metrics)
        return df.selectExpr(
            f"'{section}' as section", f"cast({key} as string) as key", f"stack({len(metrics)}, {stack}) as (metric, value)"
        )

    summary = reports.log_summary(s).select(
        F.lit("summary").alias("section"), F.lit("all").alias("key"),
        F.explode(F.create_map(
            F.lit("rows"), F.col("rows").cast("double"),
            F.lit("users"), F.col("users").cast("double"),
            F.lit("merchants"), F.col("merchants").cast("double"),
            F.lit("coupons"), F.col("coupons").cast("double"),
            F.lit("coupon_kinds"), F.col("coupon_kinds").cast("double"),
            F.lit("distance_min"), F.col("distance_min").cast("double"),
            F.lit("distance_max"), F.col("distance_max").cast("double"),
            F.lit("received"), F.col("received").cast("double"),
        )).alias("metric", "value"),
    )
    parts = [
        summary,
        freq.select(F.lit("receipt_frequency").alias("section"), "key", F.lit("users").alias("metric"),
                    F.col("value").cast("double").alias("value")),
        longform(reports.top_merchant_share(s).withColumn("k", F.lit("top20")), "top_merchant_share", "k",
                 ["top_receipts", "other_receipts", "top_share"]),
        longform(reports.discount_histogram(s), "discount_histogram", "bin", ["lower", "upper", "rows"]),
        longform(reports.distance_histogram(s), "distance_histogram", "bin", ["lower", "upper", "rows"]),
        longform(reports.discount_kind_share(s), "discount_kind_share", "is_off", ["rows", "share"]),
        longform(reports.daily_receipts(s), "daily_receipts", "date_received", ["receipts"]),
        longform(reports.weekday_weekend_mean(s), "weekday_weekend_mean", "is_weekend",
                 ["days", "receipts", "mean_receipts"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out



def unused_coupon_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop, how often customers let a coupon lie and still bought there within 15 days."""
    return point_in_time.purchases_after_unused(inputs.offline(spark, data_dir))


def scoring_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far July's receipts differ from those that models are trained on, and what is new in them."""
    offline = inputs.offline(spark, data_dir)
    learned = label_rows(offline, TRAIN).unionByName(label_rows(offline, VALIDATION)).drop("date_used")
    weekday = F.dayofweek("date_received")
    columns = ["user_id", "merchant_id", "coupon_id", "discount_spec", "distance", "weekday"]
    return point_in_time.value_drift(learned.withColumn("weekday", weekday), inputs.scoring(spark, data_dir).withColumn("weekday", weekday), columns)
