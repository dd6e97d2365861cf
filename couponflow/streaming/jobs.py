"""Streaming loads and running counts of the offline log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponflow.operators.logs import is_purchase, is_received, is_redeemed, typed_offline
from couponflow.operators.reports import daily_receipts
from couponflow.sources import loaders
from couponflow.sources.tables import OFFLINE_SCHEMA


def read_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``source`` (a folder or a glob) as an append stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(writer, checkpoint: str, available_now: bool = True, timeout: float | None = None):
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    q = w.start()
    if available_now:
        q.awaitTermination(timeout)
    return q


def _overwrite_result(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def merchant_stream_counts(typed: DataFrame) -> DataFrame:
    """Running purchases, redemptions and receipts per merchant (0 when none)."""
    return typed.groupBy("merchant_id").agg(
        F.count_if(F.coalesce(is_purchase(), F.lit(False))).alias("purchases"),
        F.count_if(F.coalesce(is_redeemed(), F.lit(False))).alias("redeemed"),
        F.count_if(F.coalesce(is_received(), F.lit(False))).alias("received"),
    )


def running_counts(spark: SparkSession, source: str, out: str, kind: str, max_files_per_trigger: int | None = None,
                   available_now: bool = True):
    """Keep a running count table up to date while files arrive.

    ``kind`` is ``daily_receipts`` or ``merchant_counts``.  The aggregate
    state is kept in the checkpoint; after each micro-batch the complete,
    updated table replaces the written result.  Late rows simply add to their
    own day's count - no watermark drops them.
    """
    typed = typed_offline(read_stream(spark, source, OFFLINE_SCHEMA, max_files_per_trigger))
    agg = daily_receipts(typed) if kind == "daily_receipts" else merchant_stream_counts(typed)
    writer = agg.writeStream.outputMode("complete").foreachBatch(_overwrite_result(f"{out}/result"))
    return _run(writer, f"{out}/_checkpoint", available_now)


def _unwritten(batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Rows whose ``row_id`` is in no other batch folder; only files with ids in the batch's range are read."""
    low, high = batch.agg(F.min("row_id"), F.max("row_id")).first()
    if low is None or batch_id == 0:
        return batch
    written = batch.sparkSession.read.schema("row_id bigint, batch_id bigint").parquet(path)
    others = written.where(F.col("row_id").between(low, high) & (F.col("batch_id") != batch_id))
    return batch.join(others.select("row_id"), "row_id", "left_anti").select(*batch.columns)


def stream_load_offline(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Append arriving offline-log files to the typed table and the quarantine.

    Each micro-batch writes into its own ``batch_id=`` folder with overwrite,
    so a batch replayed after a crash replaces its partial output instead of
    doubling it.  Rows whose ``row_id`` an earlier batch has written are left
    out, so a file that lands twice changes nothing.
    """
    raw = read_stream(spark, source, OFFLINE_SCHEMA, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = _unwritten(batch.dropDuplicates(["row_id"]), f"{out}/typed", batch_id).persist()
        loaders.type_offline(batch, impute=False).write.mode("overwrite").parquet(f"{out}/typed/batch_id={batch_id}")
        loaders.offline_quarantine(batch).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        batch.unpersist()

    return _run(raw.writeStream.foreachBatch(write), f"{out}/_checkpoint", available_now)


def read_stream_table(spark: SparkSession, path: str) -> DataFrame:
    """The table a streaming job wrote, without its batch folders."""
    df = spark.read.parquet(path)
    return df.drop("batch_id") if "batch_id" in df.columns else df
