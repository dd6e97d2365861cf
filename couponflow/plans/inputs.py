"""Typed inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponflow.operators.folds import (
    TRAIN,
    Fold,
    history,
    history_scan_filter,
    label_rows,
    label_scan_filter,
)
from couponflow.operators.logs import typed_offline, typed_online, typed_scoring, with_rate
from couponflow.sources import read_table


def version(spark: SparkSession, data_dir: str) -> str:
    """Name of the folder and state of its coupon logs: it changes when files are added or replaced.

    Only names, sizes and times of the files are read.
    """
    paths = [f"{data_dir}/{log}.parquet" for log in ("offline_log", "online_log", "scoring_log")]
    files = spark.read.format("binaryFile").load(paths)
    state = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{data_dir.rstrip('/')}#{state[0]}#{state[1]}"


def offline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed offline log."""
    return typed_offline(read_table(spark, data_dir, "offline_log"))


def offline_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed offline log with ``rate``, the fraction paid."""
    return with_rate(offline(spark, data_dir))


def offline_history(spark: SparkSession, data_dir: str, fold: Fold = TRAIN, rated: bool = True) -> DataFrame:
    """Typed offline rows of a fold's history; the scan skips data past the window."""
    raw = read_table(spark, data_dir, "offline_log").filter(history_scan_filter(fold))
    typed = typed_offline(raw)
    return history(with_rate(typed) if rated else typed, fold)


def offline_labels(spark: SparkSession, data_dir: str, fold: Fold = TRAIN) -> DataFrame:
    """Typed offline receipts of a fold's label window (pushed-down scan filter)."""
    raw = read_table(spark, data_dir, "offline_log").filter(label_scan_filter(fold))
    return label_rows(typed_offline(raw), fold)


def online_history(spark: SparkSession, data_dir: str, fold: Fold = TRAIN) -> DataFrame:
    """Typed online rows of a fold's history (pushed-down scan filter)."""
    raw = read_table(spark, data_dir, "online_log").filter(history_scan_filter(fold))
    return history(typed_online(raw), fold)


def online(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed online log."""
    return typed_online(read_table(spark, data_dir, "online_log"))


def scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed scoring log."""
    return typed_scoring(read_table(spark, data_dir, "scoring_log"))


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The point sets."""
    return read_table(spark, data_dir, "point_sets")


def submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The handed-in score file."""
    return read_table(spark, data_dir, "submissions")
