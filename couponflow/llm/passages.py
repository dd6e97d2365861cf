"""Remove passages that stand earlier in the corpus, from a suffix array built in parts.

A string of ``WINDOW`` bytes is repeated if an equal one starts earlier. Equal strings agree on which
of their short grams has the smallest hash, so that gram, their anchor, says in which part of the
suffix array they lie. Neighbouring strings with one anchor form a stretch. Equal stretches are found
first, by their hash, and only the earliest goes into the suffix array.

Strings with the anchor at nearly the same place have a middle in common, their core. A stretch is cut
by these places, and only pieces whose core stands elsewhere too are sorted. A part with very many
different stretches is cut so before it reaches a task: each core then is a part of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponflow.llm.storage import stored
from couponflow.llm.suffixes import equal_runs
from couponflow.llm.text import SAME, Texts, hashes, pieces, texts_of

WINDOW = 100
GRAM = 32
#: Different stretches that one part of the suffix array holds at most.
PART_STRETCHES = 500
#: So many neighbouring places of the anchor share a core. The second cut leaves single strings.
CUTS = (9, 1)
_PLACE_BITS = np.uint64(30)
#: Documents without id get one from here on, by a hash of their text.
_NO_ID = -(1 << 62)


def anchors(texts: Texts) -> tuple[np.ndarray, ...]:
    """Anchor hash, text, first and last start of the neighbouring windows that share an anchor, and its place."""
    data, offsets = texts
    windows, size = len(data) - WINDOW + 1, WINDOW - GRAM + 1
    if windows < 1:
        return tuple(np.zeros(0, kind) for kind in (np.uint64, int, int, int, int))
    start = np.arange(len(data) - GRAM + 1)
    gram = hashes(data, start, start + GRAM, SAME)
    low = (gram >> _PLACE_BITS << _PLACE_BITS) | start.astype(np.uint64)
    span = 1
    while span * 2 <= size:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[: windows], low[size - span :][:windows])
    anchor = (low & np.uint64((1 << 30) - 1)).astype(int)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = np.flatnonzero(owner[:windows] == owner[WINDOW - 1 :])
    if not len(inside):
        return tuple(np.zeros(0, kind) for kind in (np.uint64, int, int, int, int))
    new = np.ones(len(inside), bool)
    new[1:] = (anchor[inside[1:]] != anchor[inside[:-1]]) | (owner[inside[1:]] != owner[inside[:-1]])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(inside)) - 1
    place = anchor[inside[first]]
    return gram[place], owner[inside[first]], inside[first], inside[last], place


def repeated_spans(found: list[tuple[int, int, bytes]]) -> list[tuple[int, int, int]]:
    """Which bytes repeated windows cover in one part of the suffix array.

    ``found`` lists, in the order of the corpus, the start of each stretch, the place of its anchor and
    its bytes. The result has the index of the stretch and the start and end of each covered range.
    """
    width, cores = CUTS[0], {}
    for i, (start, anchor, text) in enumerate(found):
        nearest, last = anchor - start, len(text) - WINDOW
        for place in range(max(0, nearest - last) // width, nearest // width + 1):
            high = nearest - place * width
            core = text[high : high + WINDOW - width + 1]
            cores.setdefault((place, core), []).append((i, max(0, high - width + 1), min(high, last)))
    repeated = []
    for sharing in cores.values():
        if len(sharing) > 1:
            origin = [(i, k) for i, low, high in sharing for k in range(low, high + 1)]
            runs = equal_runs([found[i][2][k : k + WINDOW] for i, k in origin])
            repeated += [origin[k] for run in runs if len(run) > 1 for k in sorted(run)[1:]]
    covered: list[tuple[int, int, int]] = []
    for i, k in sorted(repeated):
        low = found[i][0] + k
        if covered and covered[-1][0] == i and low <= covered[-1][2]:
            low = covered.pop()[1]
        covered.append((i, low, found[i][0] + k + WINDOW))
    return covered


def _later_places(places: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The earliest place of each string, and the spans of all later ones.

    ``places`` has ``gram``, ``digest``, ``doc_id``, ``start`` and ``high``, and is stored, as are the
    earliest places, so that a join can split a string that stands in very many documents.
    """
    first = stored(places.groupBy("gram", "digest").agg(F.min(F.struct("doc_id", "start", "high")).alias("first"), F.count("*").alias("n")), "first-places")
    later = places.join(first.where("n > 1").select("gram", "digest", "first"), ["gram", "digest"]).where("doc_id <> first.doc_id OR start <> first.start")
    return first.select("gram", "first.*"), later.selectExpr("doc_id", "start AS low", "high")


def _cut_stretches(stretches: DataFrame, width: int) -> DataFrame:
    """Pieces of stretches by the place of the anchor in their windows, each under its core as ``gram``.

    The windows of a piece have the anchor at one of ``width`` neighbouring places, so they all hold the
    core, and equal windows get the same one.
    """
    nearest = f"anchor - place * {width}"  # start of the last window of the piece, if it is in the stretch
    found = stretches.withColumn("last", F.expr(f"start + length(stretch) - {WINDOW}"))
    found = found.withColumn("place", F.expr(f"explode(sequence(greatest(0, anchor - last) div {width}, (anchor - start) div {width}))"))
    found = found.withColumn("low", F.expr(f"greatest(start, {nearest} - {width - 1})")).withColumn("high", F.expr(f"least(last, {nearest})"))
    core = f"substring(stretch, int({nearest} - start + 1), {WINDOW - width + 1})"
    text = f"substring(stretch, int(low - start + 1), int(high - low + {WINDOW}))"
    return found.selectExpr(f"xxhash64(gram, place, {core}) AS gram", "doc_id", "low AS start", "anchor", f"{text} AS stretch")


def _split_part(stretches: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Cut the stretches of large parts.

    Returns the different pieces whose core several of them share, with the size ``count`` of their new
    part, and the spans of pieces that equal an earlier one.
    """
    cut = stored(_cut_stretches(stretches, width).withColumn("digest", F.xxhash64("stretch")), "pieces")
    first, later = _later_places(cut.withColumn("high", F.expr("start + length(stretch)")))
    parts = stored(first.groupBy("gram").count().where("count > 1"), "parts")
    return cut.join(first.join(parts, "gram").select("gram", "doc_id", "start", "count"), ["gram", "doc_id", "start"]), later


def _marked_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk through stretches sorted by anchor; one anchor's may span batches."""
    current, rows = None, []

    def close() -> pa.RecordBatch:
        found = repeated_spans([row[1:] for row in rows])
        fields = zip(*((rows[i][0], low, high) for i, low, high in found)) if found else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in fields], ["doc_id", "low", "high"])

    for batch in batches:
        for gram, doc_id, start, anchor, text in zip(*(batch.column(c).to_pylist() for c in ("gram", "doc_id", "start", "anchor", "stretch"))):
            if gram != current:
                if len(rows) > 1:
                    yield close()
                current, rows = gram, []
            if not rows or rows[-1][:2] != (doc_id, start):  # a repeated row is no repeat of its text
                rows.append((doc_id, start, anchor, text))
    if len(rows) > 1:
        yield close()


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining bytes.

    A byte goes if a string of ``WINDOW`` bytes covers it that also starts earlier: in a document of
    smaller id, or before in the same one. Strings never cross documents, may overlap, and are judged
    on the texts as given. Null texts are empty. Documents without id come first, in the order of a
    hash. Rows that share id and text count as one document, which stays whole in each of them. Ids
    should be unique otherwise: different texts of one id lose the passages of both.
    """
    stand_in = F.lit(_NO_ID) + F.pmod(F.xxhash64("text"), F.lit(1 << 60))
    docs = docs.select(F.coalesce("doc_id", stand_in).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    same = docs.select("doc_id", F.sha2("text", 256).alias("digest"))
    first = stored(same.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1"), "repeated-texts")
    copies = stored(same.join(first, "digest").where("doc_id <> first_id").select("doc_id"), "copies")

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield pa.RecordBatch.from_arrays([pa.array(anchors(texts_of(batch.column("text")))[0].view(np.int64))], ["gram"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = texts_of(batch.column("text"))
            gram, owner, low, high, _ = anchors(texts)
            start, digest = texts.offsets[owner], hashes(texts.data, low, high + WINDOW, SAME)
            rows = [pa.array(gram.view(np.int64)), pa.array(digest.view(np.int64)), batch.column("doc_id").take(pa.array(owner)), pa.array(low - start), pa.array(high + WINDOW - start)]
            yield pa.RecordBatch.from_arrays(rows, ["gram", "digest", "doc_id", "start", "high"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = texts_of(batch.column("text"))
            gram, owner, low, high, place = anchors(texts)
            starts = batch.column("starts")
            wanted = pc.list_flatten(starts).to_numpy() + np.repeat(texts.offsets[:-1], pc.list_value_length(starts).to_numpy())
            kept = np.flatnonzero(np.isin(low, wanted))
            gram, owner, low, high, place = (x[kept] for x in (gram, owner, low, high, place))
            whole, start = texts.data.tobytes(), texts.offsets[owner]
            text = pa.array([whole[a : b + WINDOW] for a, b in zip(low.tolist(), high.tolist())], pa.binary())
            rows = [pa.array(gram.view(np.int64)), batch.column("doc_id").take(pa.array(owner)), pa.array(low - start), pa.array(place - start), text]
            found = pa.RecordBatch.from_arrays(rows, ["gram", "doc_id", "start", "anchor", "stretch"])
            for at in range(0, len(low), 20_000):
                yield found.slice(at, 20_000)

    fields = "gram bigint, digest bigint, doc_id bigint, start bigint, high bigint"
    repeated = stored(docs.select("text").mapInArrow(grams, "gram bigint").groupBy("gram").count().where("count > 1").select("gram"), "repeated-anchors")
    first_places, later = _later_places(stored(docs.mapInArrow(find, fields).join(repeated, "gram").join(copies, "doc_id", "left_anti"), "places"))
    parts = stored(first_places.groupBy("gram").count().where("count > 1"), "parts")
    large = F.col("count") > PART_STRETCHES
    wanted = stored(first_places.join(parts, "gram").groupBy("doc_id", large.alias("large")).agg(F.collect_list("start").alias("starts")), "starts")
    stretch = "gram bigint, doc_id bigint, start bigint, anchor bigint, stretch binary"
    small, rest = (docs.join(wanted.where(which), "doc_id").mapInArrow(cut, stretch) for which in ("NOT large", "large"))
    for width in CUTS:
        split, equal = _split_part(rest, width)
        small, rest, later = small.union(split.where(~large).select(small.columns)), split.where(large), later.union(equal)
    ordered = small.repartition("gram").sortWithinPartitions("gram", "doc_id", "start")
    spans = later.union(ordered.mapInArrow(_marked_rows, "doc_id bigint, low bigint, high bigint")).groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    marks = stored(spans.unionByName(copies.withColumn("spans", F.array(F.struct(F.lit(0).cast("long").alias("low"), F.lit(-1).cast("long").alias("high"))))), "spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = []
            for doc_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
                data = np.frombuffer(text.encode(), np.uint8)
                edge = np.zeros(len(data) + 1, int)
                for span in spans or ():
                    high = min(span["high"], len(data)) if span["high"] >= 0 else len(data)
                    if high >= WINDOW and span["low"] < high:
                        edge[span["low"]] += 1
                        edge[high] -= 1
                gone = np.cumsum(edge)[:-1] > 0
                kept = data[~gone].tobytes()
                rows.append((doc_id if doc_id >= _NO_ID + (1 << 60) else None, len(data), int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()), kept))
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), [pa.int64()] * 4 + [pa.binary()])], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(marks, "doc_id", "left").mapInArrow(remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
