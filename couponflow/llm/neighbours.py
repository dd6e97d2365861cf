"""Each row beside the next one in the order of an id, without a global sort in one task."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that share one window. Beyond MAX_RANGES ranges, windows grow instead; they can spill.
RANGE_ROWS = 500
MAX_RANGES = 20_000


def with_next(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """``df`` with ``value`` of the next row by ascending ``key`` in ``name``; the first follows the last.

    Null keys come last, equal keys are ordered by a hash of the value. A single row is its own
    successor. The keys are cut into ranges of about equal counts, and each range also gets the
    first row of the range after it, so every row is shuffled once and no range needs another.
    """
    ranges = max(1, min(MAX_RANGES, df.count() // RANGE_ROWS))
    cuts = df.select(F.percentile_approx(key, [i / ranges for i in range(1, ranges)] or [0.5], 10 * ranges)).first()[0] or []
    splits = [float("-inf"), *sorted({float(c) for c in cuts}), float("inf")]
    order = F.coalesce(F.col(key).cast("double"), F.lit(float("inf")))
    ranged = Bucketizer(splits=splits, inputCol="_order", outputCol="_range").transform(df.withColumn("_order", order))
    by_range = Window.orderBy("_range")
    heads = (
        ranged.groupBy("_range")
        .agg(F.min("_order").alias("_head"))
        .withColumn("_before", F.coalesce(F.lag("_range").over(by_range), F.max("_range").over(Window.partitionBy())))
    )
    home = F.struct(F.lit(False).alias("guest"), F.col("_range").alias("range"))
    guest = F.struct(F.lit(True).alias("guest"), F.col("_before").alias("range"))
    places = F.when(F.col("_order") == F.col("_head"), F.array(home, guest)).otherwise(F.array(home))
    successor = Window.partitionBy("_place.range").orderBy("_place.guest", F.col(key).asc_nulls_last(), F.xxhash64(value))
    return (
        ranged.join(F.broadcast(heads), "_range")
        .withColumn("_place", F.explode(places))
        .withColumn(name, F.lead(value).over(successor))
        .where("NOT _place.guest")
        .drop("_order", "_range", "_head", "_before", "_place")
    )
