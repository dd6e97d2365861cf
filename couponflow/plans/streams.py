"""Streaming jobs run over a data folder until all present files are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from couponflow.session import output_dir
from couponflow.streaming import jobs


def arriving_files(data_dir: str, table: str) -> str:
    """Glob of a table's files in a landing folder (``offline_log*.parquet``)."""
    return f"{data_dir.rstrip('/')}/{table}*.parquet"


def daily_receipts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts per day, maintained from the offline log read as a stream."""
    out = output_dir(spark, "daily_receipts_stream", data_dir)
    jobs.running_counts(spark, arriving_files(data_dir, "offline_log"), out, "daily_receipts")
    return jobs.read_stream_table(spark, f"{out}/result")


def merchant_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-merchant purchases, redemptions and receipts, maintained from a stream."""
    out = output_dir(spark, "merchant_counts_stream", data_dir)
    jobs.running_counts(spark, arriving_files(data_dir, "offline_log"), out, "merchant_counts")
    return jobs.read_stream_table(spark, f"{out}/result")


def offline_log_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed offline table built by the streaming load."""
    out = output_dir(spark, "offline_log_stream_load", data_dir)
    jobs.stream_load_offline(spark, arriving_files(data_dir, "offline_log"), out)
    return jobs.read_stream_table(spark, f"{out}/typed")
