"""Plan shape: filters reach the scan, no Python in the hot path, windows on aggregates only."""

import pytest
from pyspark.sql import functions as F

from couponflow.plans import features, profiling


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [features.merchant_profile, features.user_profile, features.receipt_counts, features.receipt_gaps,
     features.first_last_flags, features.coupon_popularity, profiling.daily_receipt_ratio],
)
def test_no_python_evaluation(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_history_filter_is_pushed_to_the_scan(spark, data_root):
    df = features.merchant_profile(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [Or(LessThan(date_used,20160414),LessThan(date_received,20160414))]" in plan


def test_gap_window_runs_on_distinct_days(spark, data_root):
    df = features.receipt_gaps(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # the only window sits above an aggregate of (user, coupon, day)
    window_part = plan[plan.index("Window"):]
    assert "Aggregate [user_id" in window_part


def test_results_do_not_depend_on_partitioning(spark, data_root):
    d = f"{data_root}/sf0.01"
    a = features.user_merchant_profile(spark, d)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = features.user_merchant_profile(spark, d)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_label_joins_never_add_rows(spark, data_root):
    d = f"{data_root}/odd"
    from couponflow.plans import inputs
    from couponflow.operators.folds import TRAIN

    n = inputs.offline_labels(spark, d, TRAIN).count()
    for job in (features.receipt_counts, features.receipt_gaps, features.first_last_flags,
                features.coupon_popularity, features.days_since_history):
        df = job(spark, d)
        assert df.count() == n and df.select("row_id").distinct().count() == n


def test_approx_reports_keep_their_error_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    approx = profiling.approx_log_summary(spark, d).first()
    from couponflow.plans import inputs

    off = inputs.offline(spark, d)
    truth = off.agg(F.count_distinct("user_id").alias("u"), F.count_distinct("merchant_id").alias("m"),
                    F.count_distinct("coupon_id").alias("c")).first()
    for est, true in ((approx.users, truth.u), (approx.merchants, truth.m), (approx.coupon_kinds, truth.c)):
        assert abs(est - true) <= 0.05 * true
        if true < 100:
            assert est == true
