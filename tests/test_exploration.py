"""The exploration job stacks exactly the report tables it is made of."""

from couponflow.plans import profiling


def test_exploration_sections_match_reports(spark, data_root):
    d = f"{data_root}/odd"
    long = profiling.scoring_log_exploration(spark, d).toPandas()
    hist = profiling.discount_histogram(spark, d).toPandas()
    got = long[(long.section == "discount_histogram") & (long.metric == "rows")]
    assert sorted(zip(got.key.astype(int), got.value.astype(int))) == sorted(zip(hist.bin, hist.rows))
    kinds = profiling.discount_kind_share(spark, d).toPandas()
    got = long[(long.section == "discount_kind_share") & (long.metric == "rows")]
    assert sorted(zip(got.key.astype(int), got.value.astype(int))) == sorted(zip(kinds.is_off, kinds.rows))
    summary = profiling.log_summary(spark, d).first()
    got = long[(long.section == "summary")].set_index("metric").value
    assert int(got["rows"]) == summary.rows and int(got["users"]) == summary.users
    top = profiling.top_merchant_share(spark, d).first()
    got = long[(long.section == "top_merchant_share")].set_index("metric").value
    assert int(got["top_receipts"]) == top.top_receipts
