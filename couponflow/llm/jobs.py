"""Jobs over a corpus folder: each takes (spark, data_dir) and reads ``documents`` whole."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponflow.llm import fingerprints, merkle, mixing, neighbours, ngram_join, passages, phrase_index, quality_rules, quality_trees, repetitions, secrets, subwords, toxicity
from couponflow.llm.learn import fold
from couponflow.llm.storage import stored

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sized_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words, stored once as the mix reads them twice."""
    return stored(docs.select("doc_id", "source", mixing.word_count("text").alias("size")), "sizes")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    mix = mixing.mix_sources(sized_documents(_table(spark, data_dir, "documents")))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and digest of the pattern finds, and all spans."""
    return secrets.scan_secrets(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is good, learned from four fifths of the labelled ones."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = quality_trees.fit_quality_trees(docs, labels, fold("doc_id", 5) != 0)
    return _scored(quality_trees.score_quality(docs.select("doc_id", "text"), model), fold("doc_id", 5) == 0, QUALITY_THRESHOLD)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document, and whether it is kept."""
    docs = _table(spark, data_dir, "documents")
    model = quality_rules.fit_quality_rules(docs, _table(spark, data_dir, "labels"))
    return quality_rules.apply_quality_rules(docs.select("doc_id", "text"), model).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is toxic, learned from two thirds of the labelled ones."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels, fold("doc_id", 3) != 1)
    return _scored(toxicity.score_toxicity(docs.select("doc_id", "text"), model), fold("doc_id", 3) == 1, TOXICITY_THRESHOLD)


def _scored(docs: DataFrame, held_out: F.Column, threshold: float) -> DataFrame:
    return docs.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, whose last quarter is replaced by
    the start of the next document, and how alike they and the next document's are."""
    docs = _table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = fingerprints.learn_lexicon(docs)
    cut = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.length("text") - cut), F.substr("following", F.lit(1), cut))
    pairs = neighbours.with_next(docs, "doc_id", "text", "following").withColumn("edited", edited)
    measured = pairs.withColumn("n_chars", F.length("text").cast("long")).withColumn("edited_sha256", F.sha2("edited", 256))
    return fingerprints.fingerprint_versions(measured, lexicon, "text", {"edited": "edited", "following": "next"}).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of documents that share four fifths of their five-word shingles."""
    return ngram_join.jaccard_classes(_table(spark, data_dir, "documents"))


def piece_model(folder: str | None = None) -> str:
    """The SentencePiece model in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as pieces of the SentencePiece vocabulary, and a digest of the text decoded from them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = subwords.encode(docs, piece_model()).withColumn("pieces", F.col("ids"))
    return subwords.decode(encoded, piece_model()).select("doc_id", F.size("pieces").alias("n_pieces"), F.col("pieces").alias("ids"), F.sha2("text", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without passages of 100 bytes that stand earlier in the corpus."""
    found = passages.remove_repeats(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words that stand in ten-word phrases of ``benchmark``, and which items these are from."""
    found = phrase_index.mark_contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"),
    )


def describe_runs(docs: DataFrame) -> DataFrame:
    """Stretches of words that repeat at least four times over: how many each text has, the one that
    repeats most, and digests of all of them and of the text without the repeats."""
    found = repetitions.repeated_stretches(docs.select("doc_id", "text"))
    more = lambda best, x: F.when(x["length"] * best["period"] > best["length"] * x["period"], x).otherwise(best)
    top = F.aggregate("runs", F.get("runs", F.lit(0)), more)
    lines = F.transform("runs", lambda x: F.concat_ws(",", x["start"], x["length"], x["period"]))
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def verified_manifest(leaves: DataFrame, levels: int = 3) -> DataFrame:
    """The manifest of rows (``doc_id``, ``lang``, ``leaf``), a tree per language, and whether the
    digests ``presented`` later lead to its root."""
    manifest = merkle.build_manifest(leaves, "lang", "doc_id", levels=levels)
    folded = manifest.withColumn("folded_root", merkle.folded_root("presented", "proof"))
    return folded.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest("proof").alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
