"""Streaming jobs survive stops and restarts without losing or doubling rows."""

import os
import tempfile

import pyarrow.parquet as pq

from couponflow.operators.logs import typed_offline
from couponflow.operators.reports import daily_receipts
from couponflow.sources import read_table
from couponflow.streaming import jobs
from couponflow.testing import diff_results


def _split(src, dest, parts):
    table = pq.read_table(src)
    n = table.num_rows
    step = (n + parts - 1) // parts
    paths = []
    for i in range(parts):
        p = os.path.join(dest, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


def test_running_counts_resume_after_restart(spark, data_root):
    data = f"{data_root}/odd"
    staging = tempfile.mkdtemp(prefix="couponflow-stage-")
    landing = tempfile.mkdtemp(prefix="couponflow-land-")
    out = tempfile.mkdtemp(prefix="couponflow-out-")
    parts = _split(f"{data}/offline_log.parquet", staging, 4)
    for p in parts[:2]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    jobs.running_counts(spark, landing, out, "daily_receipts", max_files_per_trigger=1)
    for p in parts[2:]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    jobs.running_counts(spark, landing, out, "daily_receipts", max_files_per_trigger=1)
    # a third start with nothing new must not change the result
    jobs.running_counts(spark, landing, out, "daily_receipts", max_files_per_trigger=1)
    got = jobs.read_stream_table(spark, f"{out}/result").toPandas()
    want = daily_receipts(typed_offline(read_table(spark, data, "offline_log"))).toPandas()
    assert diff_results(got, want) is None


def test_stream_load_writes_each_row_once(spark, data_root):
    data = f"{data_root}/odd"
    staging = tempfile.mkdtemp(prefix="couponflow-stage-")
    landing = tempfile.mkdtemp(prefix="couponflow-land-")
    out = tempfile.mkdtemp(prefix="couponflow-out-")
    parts = _split(f"{data}/offline_log.parquet", staging, 3)
    os.link(parts[0], os.path.join(landing, "part-0.parquet"))
    jobs.stream_load_offline(spark, landing, out, max_files_per_trigger=1)
    for p in parts[1:]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    jobs.stream_load_offline(spark, landing, out, max_files_per_trigger=1)
    jobs.stream_load_offline(spark, landing, out, max_files_per_trigger=1)
    typed = jobs.read_stream_table(spark, f"{out}/typed")
    n_raw = read_table(spark, data, "offline_log").count()
    assert typed.count() == n_raw
    assert typed.select("row_id").distinct().count() == n_raw


def test_stream_load_ignores_a_file_that_lands_twice(spark, data_root):
    landing, out = tempfile.mkdtemp(prefix="couponflow-land-"), tempfile.mkdtemp(prefix="couponflow-out-")
    source = f"{data_root}/sf0.001/offline_log.parquet"
    rows = spark.read.parquet(source).count()
    os.symlink(source, os.path.join(landing, "first.parquet"))
    jobs.stream_load_offline(spark, landing, out)
    os.symlink(source, os.path.join(landing, "second.parquet"))
    jobs.stream_load_offline(spark, landing, out)
    typed = jobs.read_stream_table(spark, f"{out}/typed")
    assert (typed.count(), typed.select("row_id").distinct().count()) == (rows, rows)
