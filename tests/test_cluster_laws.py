"""Laws of the clustering and approximate-quantile jobs on the odd tables."""

import math

import numpy as np
import pandas as pd
import pytest
from couponflow.plans import profiling


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_approx_box_whiskers_follow_quartiles(spark, odd):
    rows = profiling.approx_box_statistics(spark, odd).collect()
    vals = profiling.box_statistics(spark, odd).collect()
    exact = {(r.set_name, r.dim): r for r in vals}
    for r in rows:
        e = exact[(r.set_name, r.dim)]
        assert r.points == e.points
        assert r.q1 <= r.median <= r.q3
        assert r.whisker_low >= r.q1 - 1.5 * (r.q3 - r.q1) - 1e-12
        assert r.whisker_high <= r.q3 + 1.5 * (r.q3 - r.q1) + 1e-12


def test_approx_describe_ranks(spark, data_root):
    d = f"{data_root}/sf0.01"
    approx = {r.column_name: r for r in profiling.approx_describe_columns(spark, d).collect()}
    exact = {r.column_name: r for r in profiling.describe_columns(spark, d).collect()}
    for name, e in exact.items():
        a = approx[name]
        assert (a["count"], a["min"], a["max"]) == (e["count"], e["min"], e["max"])
        assert a["mean"] == pytest.approx(e["mean"])
        assert e["min"] <= a["p25"] <= a["p50"] <= a["p75"] <= e["max"]
