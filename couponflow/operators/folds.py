"""Time folds: history windows build features, label windows give rows to learn.

All bounds are inclusive days of 2016.  A row belongs to a history window when
its purchase day is inside, or when it has no purchase day and its receipt day
is inside; a receipt belongs to a label window when it carries a coupon and its
receipt day is inside.  A purchase after the window ends keeps its receipt out
of the history, so no history row looks into the future.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Fold:
    name: str
    history_start: dt.date
    history_end: dt.date
    label_start: dt.date | None = None
    label_end: dt.date | None = None


def _d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


# The three overlapping folds (history window, label window).
TRAIN = Fold("train", _d("2016-01-01"), _d("2016-04-13"), _d("2016-04-14"), _d("2016-05-14"))
VALIDATION = Fold("validation", _d("2016-02-01"), _d("2016-05-14"), _d("2016-05-15"), _d("2016-06-15"))
SCORING = Fold("scoring", _d("2016-03-15"), _d("2016-06-30"))
FOLDS = (TRAIN, VALIDATION, SCORING)

# Days after receipt within which a purchase counts as a redemption.
HORIZON_DAYS = 15


def in_history(fold: Fold, include_unredeemed: bool = True) -> Column:
    """History membership, written as a disjunction so it reaches the scan; null where no day is known.

    ``include_unredeemed=False`` keeps purchases only (receipts without a
    purchase never enter the history).
    """
    used = F.col("date_used")
    pred = used.between(F.lit(fold.history_start), F.lit(fold.history_end))
    if include_unredeemed:
        pred = pred | (
            used.isNull() & F.col("date_received").between(F.lit(fold.history_start), F.lit(fold.history_end))
        )
    return pred


def in_label(fold: Fold) -> Column:
    """Label-window membership: a coupon received inside the window."""
    return F.col("coupon_id").isNotNull() & F.col("date_received").between(F.lit(fold.label_start), F.lit(fold.label_end))


def history(df: DataFrame, fold: Fold = TRAIN, include_unredeemed: bool = True) -> DataFrame:
    """Rows of a fold's history window."""
    return df.filter(in_history(fold, include_unredeemed))


def label_rows(df: DataFrame, fold: Fold = TRAIN) -> DataFrame:
    """Coupon receipts of a fold's label window."""
    return df.filter(in_label(fold))


def time_folds(typed: DataFrame, folds=FOLDS) -> DataFrame:
    """Long form (row_id, fold, role): one row per window a log row falls in.

    A narrow projection and explode: no join and no shuffle.
    """
    tags = []
    for f in folds:
        tags.append(F.when(in_history(f), F.struct(F.lit(f.name).alias("fold"), F.lit("history").alias("role"))))
        if f.label_start is not None:
            tags.append(F.when(in_label(f), F.struct(F.lit(f.name).alias("fold"), F.lit("label").alias("role"))))
    return (
        typed.select("row_id", F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull())).alias("t"))
        .select("row_id", "t.fold", "t.role")
    )


def with_fold_histories(typed: DataFrame, folds=FOLDS) -> DataFrame:
    """Each row once per fold whose history holds it, tagged ``fold`` (no shuffle)."""
    tags = [F.when(in_history(f), F.lit(f.name)) for f in folds]
    return typed.withColumn("fold", F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull())))


def _next_day_text(d: dt.date) -> str:
    return (d + dt.timedelta(days=1)).strftime("%Y%m%d")


def history_scan_filter(fold: Fold):
    """A filter on the raw day texts that every history row of ``fold`` passes.

    ``yyyyMMdd`` texts order like days, and surrounding spaces only make a
    text sort lower, so "text before the day after the window" is a
    necessary condition that Parquet can check against row-group statistics:
    files laid out by day skip everything after the window.
    """
    bound = _next_day_text(fold.history_end)
    return (F.col("date_used") < bound) | (F.col("date_received") < bound)


def label_scan_filter(fold: Fold):
    """Raw-text filter that every label row of ``fold`` passes (see above)."""
    return F.col("coupon_id").isNotNull() & (F.col("date_received") < _next_day_text(fold.label_end))
