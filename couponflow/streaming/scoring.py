"""Score receipts with a saved compact classifier as they arrive.

Everything the features need besides the receipt itself is fixed before the
stream starts: entity tables of the scoring history (static tables joined to
the stream), the global statistics, the imputation means and the scaling
constants of the batch feature table.  A receipt therefore gets exactly the
score the batch job gives the same receipt.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponflow.operators import boosting, compact
from couponflow.operators.logs import typed_scoring, with_rate
from couponflow.sources.tables import SCORING_SCHEMA
from couponflow.streaming.jobs import _run, read_stream


def _lit_struct(values: dict):
    return F.struct(*[F.lit(v).cast("double").alias(k) for k, v in values.items()])


def scored_stream(raw: DataFrame, model: GBTClassificationModel, tables: dict, consts: dict) -> DataFrame:
    """Typed, featured and scored receipts of a (streaming) raw scoring log."""
    typed = with_rate(typed_scoring(raw)).withColumn(
        "distance_filled", F.coalesce(F.col("distance"), F.lit(consts["distance_mean"]).cast("int"))
    )
    rows = compact.receipt_rows(typed, False, keep=("row_id",))
    joined = compact.joined_fold(rows, tables, globals_struct=_lit_struct(consts["globals"]))
    filled = compact.filled(joined, consts["means"], ("row_id", *compact.KEYS))
    return boosting.score(model, compact.scaled(filled, consts["scale"]), compact.FEATURES).select(
        "row_id", *compact.KEYS, "score"
    )


def score_receipts(spark: SparkSession, source: str, out: str, model_path: str, tables: dict, consts: dict,
                   max_files_per_trigger: int | None = None, available_now: bool = True):
    """Append scored receipts to ``out/scores``; each micro-batch owns one folder."""
    model = GBTClassificationModel.load(model_path)
    raw = read_stream(spark, source, SCORING_SCHEMA, max_files_per_trigger)
    scored = scored_stream(raw, model, tables, consts)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/scores/batch_id={batch_id}")

    return _run(scored.writeStream.foreachBatch(write), f"{out}/_checkpoint", available_now)
