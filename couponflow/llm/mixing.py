"""Mix sources to target weights by capped water-filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from couponflow.llm.storage import stored

#: Documents that are sampled together; it bounds the rows that one group of a window holds.
GROUP_ROWS = 256


def word_count(text: str | Column) -> Column:
    """Number of words, runs of anything but ASCII white space; null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycling_weights(sizes: DataFrame, cycle: int = 3) -> DataFrame:
    """``sizes`` with ``weight`` 1, 2, ..., ``cycle``, repeating over the sources by code point, null last.

    ``sizes`` has one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sizes.withColumn("weight", ((F.row_number().over(order) - 1) % cycle + 1).cast("double"))


def water_fill(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    The targets share the sum of all sizes by weight, but none exceeds ``max_epochs`` times its
    source; the excess goes to the others by weight. Raising one common level fills the sources in
    order of cap by weight, so the level is read from running sums instead of repeated rounds: a
    source is full if its cap lies under the level that would hold if all before it were full.
    """
    cap = F.col("source_size") * max_epochs
    fill = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sources.withColumn("_cap", cap)
        .withColumn("_ratio", F.col("_cap") / F.col("weight"))
        .withColumn("_total", F.sum("source_size").over(everything).cast("double"))
        .withColumn("_left", F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
        .withColumn("_open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("_level", F.max(F.when(F.col("_ratio") >= F.col("_left") / F.col("_open"), F.col("_left") / F.col("_open"))).over(everything))
        .withColumn("target", F.least("_cap", F.coalesce(F.col("_level") * F.col("weight"), F.col("_cap"))))
        .drop("_cap", "_ratio", "_total", "_left", "_open", "_level")
    )


def mix_sources(sized: DataFrame, max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """Decide how many words the mix takes of each document: ``taken``, repeats counted.

    ``sized`` has ``doc_id``, ``source`` and ``size`` in words, and should be stored, as it is read
    twice. Each source is taken whole as often as its target allows. The rest is a seeded sample:
    documents are dealt to groups of about ``GROUP_ROWS``, ordered by a hash, and taken once more
    until the group has its share; the last one is taken in part. Equal data give an equal mix.
    Null sources form one source; documents without words take nothing.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_docs"))
    targets = water_fill(cycling_weights(sources), max_epochs).drop("weight").withColumnRenamed("source", "_source")
    salt = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.ceil(F.col("_docs") / GROUP_ROWS))
    group = Window.partitionBy("source", "_group")
    order = group.orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return (
        sized.join(targets, F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("_group", salt)
        .withColumn("_rate", rate)
        .withColumn("_share", F.round(F.sum("size").over(group) * (F.col("_rate") - F.floor("_rate"))))
        .withColumn("_before", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .withColumn("_part", F.greatest(F.lit(0), F.least(F.col("size"), F.col("_share") - F.col("_before"))))
        .withColumn("taken", (F.col("size") * F.floor("_rate") + F.col("_part")).cast("long"))
        .drop("_source", "_docs", "_group", "_rate", "_share", "_before", "_part")
    )


def repeat_documents(docs: DataFrame, max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """The mix as documents: each comes whole as often as its source's target asks; ids repeat.

    A source whose target is 1.6 times its size has every document once, and each once more with a
    chance of 0.6, by a seeded hash of id and text. So every row decides by itself, no text is moved,
    and a source of one document is taken as often as its target says. Null sources form one source.
    Documents without words stay once.
    """
    size = word_count("text")
    sources = stored(docs.groupBy("source").agg(F.sum(size).alias("source_size")), "source-sizes")
    filled = water_fill(cycling_weights(sources), max_epochs)
    key = lambda c: F.coalesce(F.concat(F.lit("="), c), F.lit(""))
    rates = stored(filled.select(key("source").alias("key"), F.try_divide("target", "source_size").alias("rate")), "source-rates")
    chance = F.pmod(F.xxhash64("row.doc_id", "row.text", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    times = F.when(F.col("words") > 0, F.floor(F.col("rate") + chance)).otherwise(1).cast("int")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), key("source").alias("key"), size.alias("words"))
    taken = rows.join(rates, "key").select("row", F.explode(F.array_repeat(F.lit(0), times)))
    return taken.select("row.*")
