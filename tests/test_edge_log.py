"""Edge cases on a small hand-made log: windows, labels, flags, gaps and null rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from couponflow.operators import entity
from couponflow.operators.folds import TRAIN, history, label_rows
from couponflow.operators.logs import typed_offline, with_imputed_distance
from couponflow.sources.tables import OFFLINE_SCHEMA

# A made-up log for the test: row_id, user, merchant, coupon, spec, distance, received, used
EDGE_ROWS = [
    (1, 1, 10, 100, "20:1", 0, "20160105", "20160120"),
    (2, 1, 10, 100, "20:1", 1, "20160201", "20160217"),
    (3, 1, 20, None, None, 4, "null", "20160301"),
    (4, 2, 20, 200, "0.9", None, "20160310", "null"),
    (5, 2, 10, 100, "20:1", 3, "20160410", "20160420"),
    (6, 3, 30, 300, "30:10", 10, "20160413", ""),
    (7, 1, 10, 100, "20:1", 0, "20160414", "20160414"),
    (8, 1, 10, 100, " 20:1", 0, "20160417", None),
    (9, 1, 10, 100, "20:1 ", 0, "20160417", None),
    (10, 1, 10, 100, "20:1", 0, "20160422", None),
    (11, 4, 40, 400, "0.95", None, "20160514", "20160601"),
]


@pytest.fixture(scope="module")
def edge(spark):
    return typed_offline(spark.createDataFrame(EDGE_ROWS, OFFLINE_SCHEMA))


def _by_row(df, *cols):
    return {r["row_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_windows(edge):
    assert sorted(r.row_id for r in history(edge, TRAIN).collect()) == [1, 2, 3, 4, 6]
    assert sorted(r.row_id for r in history(edge, TRAIN, include_unredeemed=False).collect()) == [1, 2, 3]
    assert sorted(r.row_id for r in label_rows(edge, TRAIN).collect()) == [7, 8, 9, 10, 11]


def test_merchant_rules(edge):
    hist = history(edge, TRAIN)
    prof = {r.merchant_id: r for r in entity.merchant_profile(hist).collect()}
    m10, m20, m30 = prof[10], prof[20], prof[30]
    assert (m10.total_sales, m10.sales_use_coupon, m10.total_coupon) == (2, 2, 2)
    assert (m10.merchant_coupon_transfer_rate, m10.coupon_rate) == (1.0, 1.0)
    assert (m20.total_sales, m20.sales_use_coupon, m20.total_coupon, m20.coupon_rate) == (1, 0, 1, 0.0)
    assert (m30.total_sales, m30.sales_use_coupon, m30.total_coupon, m30.coupon_rate) == (None, 0, 1, None)
    buyers = {r.merchant_id: (r.buyers, r.first_buyers) for r in entity.merchant_buyers(hist).collect()}
    assert buyers == {10: (1, 1), 20: (1, None), 30: (None, None)}


def test_imputed_distance_rounds_half_to_even(edge):
    filled = with_imputed_distance(edge)
    assert {r.distance_filled for r in filled.filter(F.col("distance").isNull()).collect()} == {2}
    hist = history(filled.withColumn("rate", F.lit(0.5)), TRAIN)
    m10 = [r for r in entity.compact_merchant_features(hist).collect() if r.merchant_id == 10][0]
    assert m10.ps_distance_mean == 0


def test_dates_parse_strictly(spark):
    from couponflow.functions import parse_day

    df = spark.createDataFrame([("20160230",), ("2016011",), ("null",), ("",), (None,), ("20160101",)], "d string")
    got = [r[0] for r in df.select(parse_day("d")).collect()]
    assert got == [None, None, None, None, None, dt.date(2016, 1, 1)]
