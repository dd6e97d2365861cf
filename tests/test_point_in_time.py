"""Laws of the features known before a day, and drift with an empty side."""

import datetime as dt

from pyspark.sql import functions as F

from couponflow.operators.point_in_time import purchases_after_unused, receipt_histories, value_drift

LOG = "row_id bigint, user_id bigint, merchant_id bigint, coupon_id bigint, date_received date, date_used date"


def day(n):
    return dt.date(2016, 5, 1) + dt.timedelta(n)


def test_later_rows_change_nothing(spark):
    rows = [(i, i % 3, i % 2, i % 4 or None, day(i % 9) if i % 4 else None, day(i % 13) if i % 3 else None) for i in range(120)]
    offline = spark.createDataFrame(rows, LOG)
    scoring = spark.createDataFrame([(1, 1, 1, 1, day(5)), (2, 77, 88, 99, day(5))], LOG.rpartition(",")[0])
    before = offline.where(F.least("date_received", "date_used") < day(5))
    whole, cut = (receipt_histories(x, scoring).where("log = 'scoring'").drop("log").orderBy("row_id").collect() for x in (offline, before))
    assert whole == cut and whole[0].user_received > 0
    assert (whole[1].user_received, whole[1].user_redeem_rate, whole[1].pair_bought) == (0, None, 0)


def test_first_purchase_counts_once_within_the_limit(spark):
    rows = [(1, 1, 5, 9, day(0), None), (2, 1, 5, 9, day(0), None), (3, 1, 5, None, None, day(15)), (4, 1, 5, None, None, day(15)), (5, 2, 5, 9, day(0), None), (6, 2, 5, None, None, day(16)), (7, 3, 6, 9, day(0), day(1)), (8, 4, 7, 9, day(2), None), (9, 4, 7, None, None, day(1))]
    found = {r.merchant_id: tuple(r)[1:] for r in purchases_after_unused(spark.createDataFrame(rows, LOG)).collect()}
    assert found == {5: (3, 2, 2 / 3, 15.0), 7: (1, 0, 0.0, None)}


def test_drift_with_an_empty_side(spark):
    some = spark.createDataFrame([(1, None), (2, "x")], "a int, b string")
    read = lambda x, y: {r.feature: tuple(r)[1:] for r in value_drift(x, y, ["a", "b"]).collect()}
    assert read(some, some) == {"a": (0.0, 0, 0.0), "b": (0.0, 0, 0.0)}
    assert read(some.limit(0), some) == {"a": (None, 2, None), "b": (None, 2, None)}
    assert read(some, some.limit(0)) == {"a": (None, 0, None), "b": (None, 0, None)}
    assert read(some.limit(0), some.limit(0)) == {"a": (None, 0, None), "b": (None, 0, None)}
