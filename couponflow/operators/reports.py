"""Profiling reports: the tables behind summaries and charts of the logs.

Each report is one aggregation (plus, for histograms and box plots, one
pass over the values against a handful of per-group scalars).  Global scalars
are scalar subqueries, so they run once and reach every row as a literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponflow.functions import clean_spec, day_text_state, discount_rate, is_off, safe_ratio
from couponflow.operators.folds import HORIZON_DAYS
from couponflow.operators.logs import is_plain, is_received, is_redeemed, is_unredeemed
from couponflow.operators.quantiles import exact_quantiles


def _count_if(pred: Column) -> Column:
    return F.count_if(F.coalesce(pred, F.lit(False)))


def log_summary(typed_scoring: DataFrame) -> DataFrame:
    """Rows, distinct customers, merchants and coupons, distance and day ranges."""
    return typed_scoring.agg(
        F.count("*").alias("rows"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("merchant_id").alias("merchants"),
        F.count("coupon_id").alias("coupons"),
        F.count_distinct("coupon_id").alias("coupon_kinds"),
        F.min("distance").alias("distance_min"),
        F.max("distance").alias("distance_max"),
        F.count("date_received").alias("received"),
        F.min("date_received").alias("first_received"),
        F.max("date_received").alias("last_received"),
    )


def approx_log_summary(typed_offline: DataFrame, lg_size: int = 14) -> DataFrame:
    """Headline counts with distinct keys estimated by HyperLogLog sketches, in one pass.

    A sketch holds few keys exactly and many within about one percent.
    """

    def distinct(column: str) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_size)), F.lit(0)).alias(_DISTINCT_NAMES[column])

    return typed_offline.agg(
        F.count("*").alias("rows"),
        F.count("coupon_id").alias("coupons"),
        F.count("date_received").alias("received"),
        F.count("date_used").alias("used"),
        F.min("date_received").alias("first_received"),
        F.max("date_received").alias("last_received"),
        F.max("date_used").alias("last_used"),
        *(distinct(column) for column in _DISTINCT_NAMES),
    )


_DISTINCT_NAMES = {"user_id": "users", "merchant_id": "merchants", "coupon_id": "coupon_kinds"}


def online_log_summary(typed_online: DataFrame) -> DataFrame:
    """Rows, customers, merchants, coupons, actions and receipt-day range of the online log."""
    action = F.col("action")
    return typed_online.agg(
        F.count("*").alias("rows"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("merchant_id").alias("merchants"),
        F.count("coupon_id").alias("coupons"),
        F.count_distinct("coupon_id").alias("coupon_kinds"),
        _count_if(action == 0).alias("clicks"),
        _count_if(action == 1).alias("purchases"),
        _count_if(action == 2).alias("receipts"),
        F.count("date_received").alias("received"),
        F.min("date_received").alias("first_received"),
        F.max("date_received").alias("last_received"),
    )


def null_rates(raw: DataFrame, day_columns=("date_received", "date_used"), spec_columns=("discount_spec",)) -> DataFrame:
    """Missing rows and share per column of a raw log, counting missing-day texts."""
    missing = {}
    for c in raw.columns:
        if c in day_columns:
            pred = day_text_state(c) != "ok"
        elif c in spec_columns:
            pred = clean_spec(c).isNull()
        else:
            pred = F.col(c).isNull()
        missing[c] = _count_if(pred)
    one = raw.agg(F.count("*").alias("_rows"), *[v.alias(f"m_{k}") for k, v in missing.items()])
    stack = ", ".join(f"'{c}', m_{c}" for c in raw.columns)
    return one.selectExpr("_rows", f"stack({len(raw.columns)}, {stack}) as (column_name, missing)").select(
        "column_name", F.col("missing").cast("bigint").alias("missing"), safe_ratio("missing", "_rows").alias("share")
    )


def class_counts(typed_offline: DataFrame) -> DataFrame:
    """Redeemed, plain, unredeemed and other rows."""
    return typed_offline.agg(
        _count_if(is_redeemed()).alias("redeemed"),
        _count_if(is_plain()).alias("plain"),
        _count_if(is_unredeemed()).alias("unredeemed"),
        _count_if(~(is_redeemed() | is_plain() | is_unredeemed())).alias("neither"),
    )


def receipt_frequency(typed_online: DataFrame) -> DataFrame:
    """Customers with 0, 1, 2 or 3+ coupon rows; all four buckets always present."""
    per_user = typed_online.groupBy("user_id").agg(F.count("coupon_id").alias("c"))
    one = per_user.agg(
        _count_if(F.col("c") == 0).alias("b0"),
        _count_if(F.col("c") == 1).alias("b1"),
        _count_if(F.col("c") == 2).alias("b2"),
        _count_if(F.col("c") >= 3).alias("b3"),
    )
    return one.selectExpr("stack(4, '0', b0, '1', b1, '2', b2, '3+', b3) as (bucket, users)")


def histogram(values: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of ``col`` over [min, max]; the last bin is closed.

    A value's bin is 1 plus the number of inner edges ``lo + i*(hi-lo)/bins``
    at or below it.  A constant column spans [v - 0.5, v + 0.5].  All bins
    are returned, empty ones with 0.
    """
    v = values.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    stats = v.agg(F.min("v").alias("mn"), F.max("v").alias("mx"))
    lo_e = F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn"))
    hi_e = F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx"))
    bounds = stats.select(lo_e.alias("lo"), hi_e.alias("hi"))
    placed = v.withColumns(
        {
            "_lo": bounds.select("lo").scalar(),
            "_w": bounds.select((F.col("hi") - F.col("lo")) / bins).scalar(),
        }
    )
    edges_below = F.size(
        F.filter(F.sequence(F.lit(1), F.lit(bins - 1)), lambda i: F.col("_lo") + i * F.col("_w") <= F.col("v"))
    )
    counts = placed.select((edges_below + 1).alias("bin")).groupBy("bin").agg(F.count("*").alias("rows"))
    frame = bounds.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "lo", "hi")
    frame = frame.select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * ((F.col("hi") - F.col("lo")) / bins)).alias("lower"),
        (F.col("lo") + F.col("bin") * ((F.col("hi") - F.col("lo")) / bins)).alias("upper"),
    )
    return frame.join(counts, "bin", "left").select(
        F.col("bin").cast("int"), "lower", "upper", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def discount_histogram(typed_scoring: DataFrame) -> DataFrame:
    """Ten-bin histogram of the fraction paid."""
    return histogram(typed_scoring.select(discount_rate("discount_spec").alias("rate")), "rate")


def distance_histogram(typed_scoring: DataFrame) -> DataFrame:
    """Ten-bin histogram of distance."""
    return histogram(typed_scoring, "distance")


def discount_kind_share(typed_scoring: DataFrame) -> DataFrame:
    """Rows and share of spend-and-save against percentage specs."""
    specs = typed_scoring.filter(clean_spec("discount_spec").isNotNull())
    total = specs.select(F.count("*")).scalar()
    return (
        specs.groupBy(is_off("discount_spec").alias("is_off"))
        .agg(F.count("*").alias("rows"))
        .select("is_off", "rows", (F.col("rows") / total).alias("share"))
    )


def daily_receipts(typed: DataFrame) -> DataFrame:
    """Rows per valid receipt day; days without receipts are absent."""
    return (
        typed.filter(F.col("date_received").isNotNull())
        .groupBy("date_received")
        .agg(F.count("*").alias("receipts"))
    )


def weekday_weekend_mean(typed: DataFrame) -> DataFrame:
    """Observed days, receipts and mean receipts per day, weekdays against weekends."""
    daily = daily_receipts(typed)
    weekend = F.when(F.weekday("date_received") >= 5, 1).otherwise(0)
    return (
        daily.groupBy(weekend.alias("is_weekend"))
        .agg(F.count("*").alias("days"), F.sum("receipts").alias("receipts"))
        .select("is_weekend", "days", "receipts", (F.col("receipts") / F.col("days")).alias("mean_receipts"))
    )


def is_timely(horizon: int = HORIZON_DAYS) -> Column:
    """A coupon bought at most ``horizon`` days after receipt (no lower bound)."""
    return F.coalesce(
        is_received() & (F.datediff("date_used", "date_received") <= horizon), F.lit(False)
    )


def daily_redemptions(typed_offline: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Timely redemptions per purchase day."""
    return (
        typed_offline.filter(is_timely(horizon))
        .groupBy("date_used")
        .agg(F.count("*").alias("redemptions"))
    )


def daily_receipt_ratio(typed_offline: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per day with timely redemptions: receipts that day / timely redemptions that day."""
    red = daily_redemptions(typed_offline, horizon).withColumnRenamed("date_used", "day")
    rec = daily_receipts(typed_offline).withColumnRenamed("date_received", "day")
    return red.join(rec, "day", "left").select(
        "day",
        F.coalesce("receipts", F.lit(0)).alias("receipts"),
        "redemptions",
        safe_ratio("receipts", "redemptions").alias("receipts_per_redemption"),
    )


def top_merchant_share(typed_scoring: DataFrame, top: int = 20) -> DataFrame:
    """Receipts of the ``top`` largest merchants against all others.

    ``orderBy().limit()`` runs as a distributed top-k; only ``top`` rows
    reach the final sum.
    """
    per = typed_scoring.filter(is_received()).groupBy("merchant_id").agg(F.count("*").alias("n"))
    total = per.select(F.sum("n")).scalar()
    top_sum = per.orderBy(F.desc("n")).limit(top).agg(F.sum("n").alias("top_receipts"))
    return top_sum.select(
        F.coalesce("top_receipts", F.lit(0)).cast("bigint").alias("top_receipts"),
        (F.coalesce(total, F.lit(0)) - F.coalesce("top_receipts", F.lit(0))).cast("bigint").alias("other_receipts"),
        F.try_divide(F.col("top_receipts").cast("double"), total.cast("double")).alias("top_share"),
    )


def _described_values(typed_offline: DataFrame) -> DataFrame:
    delay = F.datediff("date_used", "date_received").cast("double")
    return typed_offline.select(
        F.col("distance").cast("double").alias("distance"),
        discount_rate("discount_spec").alias("rate"),
        delay.alias("delay"),
    ).selectExpr("stack(3, 'distance', distance, 'rate', rate, 'delay', delay) as (column_name, value)")


def describe_columns(typed_offline: DataFrame, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """count, mean, sample sd, min, quartiles and max of distance, rate and delay.

    Exact quartiles interpolate at ``q*(count-1)`` with Spark's ``percentile``,
    whose buffer holds one counter per distinct value: distance classes,
    discount rates and day delays have small domains, so this stays small at
    any row count.  ``approx=True`` uses ``percentile_approx`` (rank error at
    most count/accuracy).
    """
    qs = [0.25, 0.5, 0.75]
    v = _described_values(typed_offline)
    q = F.percentile_approx("value", qs, accuracy) if approx else F.percentile("value", qs)
    return (
        v.groupBy("column_name")
        .agg(
            F.count("value").alias("count"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"),
            F.min("value").alias("min"),
            q.alias("_q"),
            F.max("value").alias("max"),
        )
        .select(
            "column_name", "count", "mean", "std", "min",
            F.col("_q")[0].cast("double").alias("p25"),
            F.col("_q")[1].cast("double").alias("p50"),
            F.col("_q")[2].cast("double").alias("p75"),
            "max",
        )
    )


def coordinate_values(points: DataFrame) -> DataFrame:
    """(set_name, dim, value) for every coordinate of points with coords."""
    return points.filter(F.col("coords").isNotNull()).select(
        "set_name", F.posexplode("coords").alias("pos", "value")
    ).select("set_name", (F.col("pos") + 1).cast("int").alias("dim"), "value")


def box_statistics(points: DataFrame, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per (set_name, dim).

    Pass one computes quartiles per group (exact: distributed ranks; approx:
    ``percentile_approx`` with rank error at most points/accuracy); pass two
    checks every value against its group's fences (a join to one row per group).
    """
    v = coordinate_values(points)
    qs = [0.25, 0.5, 0.75]
    if approx:
        stats = v.groupBy("set_name", "dim").agg(
            F.count("value").alias("points"), F.percentile_approx("value", qs, accuracy).alias("_q")
        ).select(
            "set_name", "dim", "points",
            F.col("_q")[0].cast("double").alias("q1"),
            F.col("_q")[1].cast("double").alias("median"),
            F.col("_q")[2].cast("double").alias("q3"),
        )
    else:
        # continuous values: distributed ranks instead of one buffer per group
        stats = exact_quantiles(v, ["set_name", "dim"], "value", qs).select(
            "set_name", "dim", F.col("n").alias("points"),
            F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"),
        )
    iqr = F.col("q3") - F.col("q1")
    fenced = stats.select(
        "set_name", "dim", (F.col("q1") - 1.5 * iqr).alias("lo_fence"), (F.col("q3") + 1.5 * iqr).alias("hi_fence")
    )
    inside = F.col("value").between(F.col("lo_fence"), F.col("hi_fence"))
    whiskers = v.join(fenced, ["set_name", "dim"]).groupBy("set_name", "dim").agg(
        F.min(F.when(F.col("value") >= F.col("lo_fence"), F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= F.col("hi_fence"), F.col("value"))).alias("whisker_high"),
        _count_if(~inside).alias("outliers"),
    )
    return stats.join(whiskers, ["set_name", "dim"]).select(
        "set_name", "dim", "points", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )


def preview_rows(raw: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest row_id, exactly as landed (a top-k, not a scan sort)."""
    return raw.orderBy("row_id").limit(n)


def discount_parse(*typed_logs: DataFrame) -> DataFrame:
    """Every distinct spec (case and spaces ignored) with kind, parts, rate and row count."""
    from couponflow.functions import spec_saving, spec_threshold

    specs = None
    for df in typed_logs:
        s = df.select(F.lower(clean_spec("discount_spec")).alias("discount_spec"))
        specs = s if specs is None else specs.unionByName(s)
    counted = specs.filter(F.col("discount_spec").isNotNull()).groupBy("discount_spec").agg(F.count("*").alias("rows"))
    return counted.select(
        "discount_spec",
        is_off("discount_spec").alias("is_off"),
        spec_threshold("discount_spec").alias("threshold"),
        spec_saving("discount_spec").alias("saving"),
        discount_rate("discount_spec").alias("discount_rate"),
        "rows",
    )
