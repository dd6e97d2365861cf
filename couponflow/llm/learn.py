"""Labelled rows for fitting, and scores for whole tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from couponflow.llm.text import Texts, pieces, texts_of

def fold(doc_id: str | Column, folds: int) -> Column:
    """Fixed fold of a document: CRC-32 of its id as text, modulo the number of folds; null: -1."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds, F.lit(-1))


def labelled(docs: DataFrame, labels: DataFrame, label: str, learn: Column | None, rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``rows`` labelled documents, picked by a hash of their ids.

    ``learn`` says which ids may be learned from (all if None). Rows of ``labels`` without id or
    label are left out; where an id has several labels, the largest holds. Equal data give an equal
    sample, whose ids are few enough to broadcast.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & (F.lit(True) if learn is None else learn))
        .groupBy("doc_id")
        .agg(F.max(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")


def gather(sample: DataFrame, features: Callable[[Texts, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of a ``labelled`` sample on the driver, one short row per document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = features(texts_of(batch.column("text")), batch.column("label").to_numpy(zero_copy_only=False))
            values = pa.array(list(found.astype(np.float64)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), values], ["doc_id", "label", "features"])

    found = sample.mapInArrow(measure, "doc_id bigint, label double, features array<double>").toArrow().sort_by("doc_id")
    if not found.num_rows:
        return np.zeros((0, 1)), np.zeros(0)
    values = found["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(found.num_rows, -1), found["label"].to_numpy()


def with_columns(docs: DataFrame, measure: Callable[[Texts], list[np.ndarray]], added: str) -> DataFrame:
    """``docs`` with what ``measure`` finds in each text, in last columns named and typed by the DDL
    text ``added``; columns of these names are replaced."""
    fields = StructType.fromDDL(added).fields
    docs = docs.drop(*(f.name for f in fields))
    names = [*docs.columns, *(f.name for f in fields)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = [pa.array(x) for x in measure(texts_of(batch.column("text")))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names)

    return docs.mapInArrow(run, StructType([*docs.schema.fields, *fields]))
