"""Exact Jaccard join of documents on word n-grams, as a blocked sparse matrix product.

The matrix has a row per distinct set of n-grams and a column per n-gram. Only columns that can
decide a pair are multiplied: if two sets are alike enough, they share an n-gram among the first
few of each in any fixed order, and how many that are follows from the sizes. Rare n-grams come
first in the order, so passages that many documents share seldom open a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponflow.llm.components import components
from couponflow.llm.marks import is_marked, marked, marks
from couponflow.llm.storage import stored
from couponflow.llm.text import Texts, hashes, mix, pieces, spans, texts_of, windows

#: Bits of the number of counters for document frequencies, and of counters in one row while they are summed.
COUNTER_BITS = 22
_SLICE_BITS = 10
#: Sets that are compared with one other set in a block.
BLOCK_ROWS = 128


class Sets(NamedTuple):
    """Distinct n-grams of several texts; those of text i are ``gram[first[i]:first[i + 1]]``."""

    gram: np.ndarray
    first: np.ndarray

    @property
    def size(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.size)

    @property
    def signature(self) -> np.ndarray:
        """A 64-bit hash of each whole set."""
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.gram ^ np.uint64(0x5BF03635)))])
        return mix(sums[self.first[1:]] - sums[self.first[:-1]] + self.size.astype(np.uint64)).view(np.int64)


def _counter(gram: np.ndarray) -> np.ndarray:
    return (gram >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def ngram_sets(texts: Texts, size: int, ranks: np.ndarray | None = None) -> Sets:
    """Distinct word n-grams of each text, in the common order. A text of fewer words has its whole
    sequence as one; a text without words has none. ``ranks`` puts n-grams of higher rank last."""
    words = spans(texts)
    found, count = hashes(texts.data, words.start, words.end), len(texts.offsets) - 1
    grams, owner = windows(found, size), words.owner
    whole = owner[: len(grams)] == owner[len(owner) - len(grams) :]
    short = np.flatnonzero((np.diff(words.first) > 0) & (np.diff(words.first) < size))
    sequences = np.array([windows(found[words.first[i] : words.first[i + 1]], words.first[i + 1] - words.first[i])[0] for i in short], np.uint64)
    gram = np.concatenate([grams[whole], mix(sequences + np.uint64(1))])
    owner = np.concatenate([owner[: len(grams)][whole], short])
    order = np.lexsort((gram, owner) if ranks is None else (gram, ranks[_counter(gram)], owner))
    gram, owner = gram[order], owner[order]
    new = np.ones(len(gram), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (owner[1:] != owner[:-1])
    return Sets(gram[new], np.searchsorted(owner[new], np.arange(count + 1)))


def frequency_ranks(docs: DataFrame, size: int) -> np.ndarray:
    """For each counter, how frequent its n-grams are: 0 up to twice the mean of all counters, then a
    rank more for every quarter of a doubling."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in pieces(batches):
            cell, times = np.unique(_counter(ngram_sets(texts_of(batch.column("text")), size).gram), return_counts=True)
            table[cell] += times.astype(np.uint32)
        # most counts are small: each slice has as many bytes a counter as its largest needs
        rows = [row.astype(np.min_scalar_type(row.max())).tobytes() for row in table.reshape(-1, 1 << _SLICE_BITS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int32()), pa.array(rows, pa.binary())], ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch.column("slice").to_pylist(), batch.column("counts")):
                sums[k] = sums.get(k, 0) + np.frombuffer(counts.as_buffer(), f"u{len(counts.as_buffer()) >> _SLICE_BITS}").astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["slice", "counts"])

    fields = "slice int, counts binary"
    found = docs.select("text").mapInArrow(count, fields).repartition("slice").mapInArrow(add, fields).toArrow()
    table = np.zeros((1 << COUNTER_BITS - _SLICE_BITS, 1 << _SLICE_BITS), np.float32)
    for k, counts in zip(found["slice"].to_pylist(), found["counts"].to_pylist()):
        table[k] = np.frombuffer(counts, np.float32)
    return np.maximum(0, np.ceil(4 * np.log2(np.maximum(table.ravel(), 1) / (2 * max(table.mean(), 1))))).astype(np.uint8)


def document_sets(docs: DataFrame, size: int, percent: int, ranks: np.ndarray) -> DataFrame:
    """``doc_id``, ``node`` (hash of the whole set, null if empty), ``n_shingles`` and ``opening``,
    the first n-grams, of which two sets that are alike enough share one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets = ngram_sets(texts_of(batch.column("text")), size, ranks)
            n = sets.size
            opening = np.where(n > 0, n - (percent * n + 99) // 100 + 1, 0)
            kept = np.arange(len(sets.gram)) - sets.first[:-1][sets.owner] < opening[sets.owner]
            ends = pa.array(np.concatenate([[0], np.cumsum(opening)]), pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(sets.gram[kept].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets.signature, mask=n == 0), pa.array(n), lists], ["doc_id", "node", "n_shingles", "opening"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, node bigint, n_shingles bigint, opening array<bigint>")


def confirmed(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets have ``percent`` of their union in common.

    Each block multiplies the row of one ``a`` with up to about ``BLOCK_ROWS`` rows ``b``; a hot
    ``a`` gets several blocks. ``nodes`` has each ``node`` with the ``doc_id`` that holds its text.
    """
    blocks = stored(pairs.groupBy("a").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")), "blocks")
    rows = pairs.join(blocks, "a").select(F.col("b").alias("node"), "a", F.pmod(F.xxhash64("b"), "blocks").cast("int").alias("block"), F.lit(1).alias("part"))
    leads = blocks.select(F.col("a").alias("node"), "a", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(0).alias("part"))
    wanted = stored(rows.union(leads).join(nodes, "node"), "compared")

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lead, lead_set = None, np.zeros(0, np.uint64)
        for batch in pieces(batches):
            sets = ngram_sets(texts_of(batch.column("text")), size)
            a, node, part = (batch.column(c).to_numpy() for c in ("a", "node", "part"))
            true = sets.signature == node
            cuts = [0, *(np.flatnonzero(np.diff(a)) + 1), len(a)]
            linked = []
            for low, high in zip(cuts, cuts[1:]):
                if a[low] != lead:
                    lead, lead_set = a[low], np.zeros(0, np.uint64)
                for i in np.flatnonzero((part[low:high] == 0) & true[low:high])[:1] + low:
                    lead_set = np.sort(sets.gram[sets.first[i] : sets.first[i + 1]])
                if not len(lead_set):
                    continue
                gram = sets.gram[sets.first[low] : sets.first[high]]
                shared = lead_set[np.minimum(np.searchsorted(lead_set, gram), len(lead_set) - 1)] == gram
                sums = np.concatenate([[0], np.cumsum(shared)])
                ends = sets.first[low : high + 1] - sets.first[low]
                overlap, n = np.diff(sums[ends]), sets.size[low:high]
                linked += (low + np.flatnonzero((100 * overlap >= percent * (n + len(lead_set) - overlap)) & (part[low:high] == 1) & true[low:high])).tolist()
            yield pa.RecordBatch.from_arrays([pa.array(a[linked]), pa.array(node[linked])], ["a", "b"])

    return (
        docs.select("doc_id", "text")
        .where(is_marked(marks(wanted, "doc_id"), "doc_id"))
        .join(wanted, "doc_id")
        .select("a", "block", "part", "node", "text")
        .repartition("a", "block")
        .sortWithinPartitions("a", "block", "part")
        .mapInArrow(multiply, "a bigint, b bigint")
    )


def jaccard_classes(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links reach.

    Two documents link when their sets of lower-cased word n-grams share ``percent`` of their union.
    Equal sets are one row of the matrix, so copies never meet. First every set is compared with the
    one other that leads most of its opening n-grams. Then all pairs that share an early
    n-gram and do not hang on the same lead are compared, so no link between groups is lost. A
    document without words, or without an id, links with nothing.
    """
    sets = stored(document_sets(docs, size, percent, frequency_ranks(docs, size)), "sets")
    nodes = stored(sets.where("node IS NOT NULL AND doc_id IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n")), "nodes")
    opening = sets.where("node IS NOT NULL").select("node", F.explode("opening").alias("gram"))
    shared = stored(opening.groupBy("gram").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high").select("gram"), "shared")
    entries = stored(_entries(sets, marks(shared, "gram")).join(shared, "gram").distinct().join(nodes.select("node", "n"), "node").withColumn("component", F.col("node")), "entries")

    ids = nodes.select("node", F.col("first_id").alias("doc_id"))
    links = stored(confirmed(stored(_pairs_with_leads(entries, percent), "lead-pairs"), docs, ids, size, percent), "lead-links")
    led = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
    entries = _undecided(entries.drop("component").join(led, "node", "left").withColumn("component", F.coalesce("component", "node")))
    links = links.union(confirmed(stored(_pairs_between(entries, percent), "rest-pairs"), docs, ids, size, percent))

    lowest = stored(nodes.join(components(links), "node", "left").select("node", "first_id", F.coalesce("component", "node").alias("component")), "classes")
    named = stored(lowest.groupBy("component").agg(F.min("first_id").alias("component_id")), "names")
    of_node = stored(lowest.join(named, "component").select("node", "component_id"), "components")
    return sets.select("doc_id", "n_shingles", "node").join(of_node, "node", "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def _entries(sets: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """``node``, ``place`` and ``gram`` of the opening n-grams that are marked in ``bitmap``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            opening = batch.column("opening")
            size, gram = opening.value_lengths().to_numpy(), opening.flatten().to_numpy()
            kept = np.flatnonzero(marked(bitmap, gram))
            place = np.arange(len(gram)) - np.repeat(np.cumsum(size) - size, size)
            node = np.repeat(batch.column("node").to_numpy(), size)
            yield pa.RecordBatch.from_arrays([pa.array(node[kept]), pa.array(place[kept], pa.int32()), pa.array(gram[kept])], ["node", "place", "gram"])

    return sets.where("node IS NOT NULL").select("node", "opening").mapInArrow(run, "node bigint, place int, gram bigint")


def _undecided(entries: DataFrame) -> DataFrame:
    """The entries of n-grams whose sets do not all hang on one lead."""
    entries = stored(entries, "entries")
    mixed = stored(entries.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("gram"), "mixed")
    return stored(entries.join(mixed, "gram"), "undecided")


def _pairs_with_leads(entries: DataFrame, percent: int) -> DataFrame:
    """Each set with the one other (``a``) that leads most of its n-grams. An n-gram's lead has the
    fewest rarer ones before it: a text that others were edited from comes before its versions."""
    first = F.min(F.struct("place", "node", "n")).alias("lead")
    leads = stored(entries.groupBy("gram").agg(first).select("gram", *(F.col(f"lead.{c}").alias(f"a_{c}") for c in ("node", "n", "place"))), "leads")
    sets = entries.select("gram", *(F.col(c).alias(f"b_{c}") for c in ("node", "n", "place")))
    votes = sets.join(leads, "gram").where("a_node <> b_node").groupBy("a_node", "b_node").agg(F.count("*").alias("votes"), F.bool_or(F.expr(_room(percent))).alias("room")).where("room")
    return votes.groupBy(F.col("b_node").alias("b")).agg(F.max_by("a_node", F.struct("votes", "a_node")).alias("a")).select("a", "b")


def _room(percent: int) -> str:
    """Whether two sets can be alike enough if a shared n-gram is the first one they share.

    Sets of n and m n-grams must share ``percent / (100 + percent)`` of n + m. All of these stand
    at or behind the first shared one, so both sets must have room for them from its place on.
    """
    return f"{100 + percent} * least(a_n - a_place, b_n - b_place) >= {percent} * (a_n + b_n)"


def _sides(entries: DataFrame) -> list[DataFrame]:
    """The entries as those of a set ``a`` and those of a set ``b``."""
    return [entries.select("gram", *(F.col(c).alias(f"{side}_{c}") for c in ("node", "component", "n", "place"))) for side in "ab"]


def _pairs_with_room(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets of different components with room behind a shared n-gram, as behind the first one
    that two sets share if they are alike enough."""
    left, right = _sides(entries)
    return left.join(right, "gram").where(f"a_component < b_component AND {_room(percent)}").select("a_node", "b_node").distinct()


def _pairs_between(entries: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets of different components that share enough early n-grams to be alike enough.

    Shared n-grams count as early up to where there is room for all but a twentieth of those that
    the sets must share. Later ones are fewer than that; those behind the end of an opening are
    fewer than ``percent`` of the larger set. What is missing must have been counted. Only pairs with
    room are counted, as a passage that many texts share would open a pair of any two of them. Each
    of them is one row with the n-grams of both sets, so a pair does not grow with what it shares.
    """
    needed = f"(({percent} * (a_n + b_n) + {99 + percent}) div {100 + percent})"
    spare = f"({percent} * (a_n + b_n) div {20 * (100 + percent)})"
    later = f"greatest({needed} - {spare} - 1, ({percent} * greatest(a_n, b_n) + 99) div 100 - 1)"
    pairs = stored(_pairs_with_room(entries, percent), "near-pairs")
    listed = entries.groupBy("node", "n").agg(F.collect_list(F.struct("gram", "place")).alias("grams"))
    for side in "ab":
        pairs = pairs.join(listed.select(*(F.col(c).alias(f"{side}_{c}") for c in listed.columns)), f"{side}_node")
    early = (f"filter({side}_grams, x -> {side}_n - x.place >= {needed} - {spare}).gram" for side in "ab")
    counted = pairs.withColumn("n", F.expr(f"size(array_intersect({', '.join(early)}))"))
    return counted.where(f"n + {later} >= {needed}").select(F.col("a_node").alias("a"), F.col("b_node").alias("b"))
