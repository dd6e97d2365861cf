"""Customer segments: k-means on standardised habits, each different set of habits once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponflow.functions import safe_ratio
from couponflow.operators.cluster import _moved, assign, centroid_arrays, seeded_centroids
from couponflow.operators.logs import is_purchase, is_received

HABITS = ["received", "redeem_rate", "merchants", "discount_mean", "distance_mean"]


def coupon_habits(offline: DataFrame) -> DataFrame:
    """Five habits of every customer with coupons, over these rows (needs ``rate``)."""
    return (
        offline.where(is_received()).groupBy("user_id")
        .agg(F.count("*").alias("received"), F.count_if(is_purchase()).alias("_redeemed"), F.count_distinct("merchant_id").alias("merchants"),
             F.avg("rate").alias("discount_mean"), F.avg("distance").alias("distance_mean"))
        .select("user_id", "received", safe_ratio("_redeemed", "received").alias("redeem_rate"), "merchants", "discount_mean", "distance_mean")
    )


def standardised(habits: DataFrame, columns: list[str]) -> DataFrame:
    """``habits`` with ``coords``: missing values become the mean, and a column without spread is 0 throughout."""
    fields = [f(c).alias(f"{name}_{c}") for c in columns for name, f in (("mean", F.avg), ("known", F.count), ("low", F.min), ("high", F.max), ("spread", F.stddev_pop))]
    found = habits.agg(F.count("*").alias("rows"), *fields).first()
    # filling with the mean leaves the mean and adds nothing to the squared deviations
    spread = lambda c: (found[f"spread_{c}"] or 0.0) * (found[f"known_{c}"] / max(1, found["rows"])) ** 0.5 if found[f"low_{c}"] != found[f"high_{c}"] else 0.0
    scaled = [F.coalesce((F.col(c) - found[f"mean_{c}"]) / spread(c), F.lit(0.0)) if spread(c) else F.lit(0.0) for c in columns]
    return habits.withColumn("coords", F.array(*scaled))


def segmented(habits: DataFrame, columns: list[str], k: int = 5, seed: int = 0, max_rounds: int = 100) -> DataFrame:
    """``habits`` with ``segment``, 0 to k - 1, by k-means on the standardised ``columns``.

    Customers with equal habits are one weighted point, so they stay together and cost nothing more.
    It starts from k different points picked by a seeded hash and ends when no centre moves.
    """
    customers = standardised(habits, columns)
    points = customers.groupBy("coords").agg(F.count("*").alias("n")).select(F.lit("all").alias("set_name"), F.lit(0).alias("point_id"), "coords", "n").persist()
    centres = {(r["set_name"], r["cluster"]): list(r["centroid"]) for r in seeded_centroids(points, {"all": k}, seed).collect()}
    spark = habits.sparkSession
    for _ in range(max_rounds if centres else 0):
        means = [(F.sum(F.get("coords", F.lit(i)) * F.col("n")) / F.sum("n")).alias(f"m{i}") for i in range(len(columns))]
        found = assign(points, None, centroid_arrays(spark, centres)).groupBy("cluster").agg(*means).collect()
        moved = centres | {("all", r["cluster"]): [r[f"m{i}"] for i in range(len(columns))] for r in found}
        if not _moved(centres, moved):
            break
        centres = moved
    points.unpersist()
    placed = assign(customers.withColumn("set_name", F.lit("all")), None, centroid_arrays(spark, centres))
    return placed.drop("set_name", "coords").withColumnRenamed("cluster", "segment")


def segment_profile(segments: DataFrame, columns: list[str]) -> DataFrame:
    """Customers and mean of each habit per segment."""
    return segments.groupBy("segment").agg(F.count("*").alias("customers"), *(F.avg(c).alias(c) for c in columns))
