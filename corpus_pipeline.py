"""Prepare a text corpus for training: filter, deduplicate, mask, mix, and encode its documents.

Each stage takes (spark, docs, data_dir) and returns the documents that go on; it is written as
Parquet and read again before the next one. All stages but the last keep the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponflow.llm import mixing, ngram_join, secrets, subwords, toxicity
from couponflow.llm.jobs import TOXICITY_THRESHOLD, piece_model
from couponflow.llm.marks import is_marked, marks
from couponflow.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose chance of being toxic is under the threshold. Null and empty texts are scored
    like others, and repeated rows alike."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    spare = "_" * (max(map(len, docs.columns)) + 1)  # a column of documents may be named like the score
    scored = toxicity.score_toxicity(docs.withColumnRenamed("score", spare), model)
    return scored.where(F.col("score") < TOXICITY_THRESHOLD).drop("score").withColumnRenamed(spare, "score").select(*(F.col(f"`{c}`") for c in docs.columns))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate class. Rows that share id and text count
    as one document; documents without id or without words stay."""
    classes = stored(ngram_join.jaccard_classes(docs).select("doc_id", "component_id"), "near-duplicates")
    dropped = classes.where("doc_id <> component_id").select("doc_id").distinct()
    # only documents that may be dropped are looked up, so that the texts of all others stay where they are
    looked_up = is_marked(marks(dropped, "doc_id"), "doc_id")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    kept = docs.where(~looked_up).union(docs.where(looked_up).join(dropped, "doc_id", "left_anti").select(*columns))
    repeated = classes.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return kept
    return kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id", "text"]).union(kept.where("doc_id IS NULL"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with placeholders in place of secrets. Null and empty texts stay as they are."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; one source may repeat its documents up to three times."""
    return mixing.repeat_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the ids of their pieces in place of the text; null and empty texts have none."""
    return subwords.encode(docs, piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_class),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
