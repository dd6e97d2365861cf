"""Find passages of a test set in a corpus, by a positional inverted index.

The index is cut by documents: each block of about two megabytes of text is one row, with a sorted
list of places for every term of its texts. A search takes the phrases of the test set to the
blocks. In each block a phrase starts from the list of its rarest term; the lists of the others
follow by frequency, shifted by their place in the phrase, and only places in all of them remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponflow.llm.storage import stored
from couponflow.llm.text import Texts, byte_class, hashes, pieces, spans, texts_of

#: Bytes between words: all of ASCII but letters and digits.
GAP = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))
#: Numbers left free between the words of two documents, so that no phrase spans both.
FREE = 64
#: Words of the test set that one search holds at a time, and places that it compares at once.
PORTION_WORDS = 1 << 20
SLICE = 1 << 22
#: A row group of the stored index is written and read whole; a few blocks fill it.
ROW_GROUP_BYTES = 1 << 24

_INDEX = "block bigint, doc_ids array<bigint>, n_words array<int>, first array<int>, terms array<bigint>, ends array<int>, places array<int>"
_MATCHES = "block bigint, doc int, item_id bigint, exact boolean, low int, high int"


class Block(NamedTuple):
    """Places of the words of several texts: those of ``terms[i]`` are ``places[ends[i]:ends[i + 1]]``.

    Words are numbered through the block; those of text i begin with ``first[i]``.
    """

    n_words: np.ndarray
    first: np.ndarray
    terms: np.ndarray
    ends: np.ndarray
    places: np.ndarray


def index_texts(texts: Texts) -> Block:
    words = spans(texts, GAP)
    term, n = hashes(texts.data, words.start, words.end).view(np.int64), np.diff(words.first)
    first = np.cumsum(n + FREE) - n
    order = np.argsort(term, kind="stable")
    term = term[order]
    new = np.flatnonzero(np.append(True, term[1:] != term[:-1])[: len(term)])
    return Block(n, first, term[new], np.append(new, len(term)), (np.arange(len(term)) + np.repeat(first - words.first[:-1], n))[order])


class Phrases(NamedTuple):
    """Phrases of up to ``size`` terms: row i of ``term`` points into ``terms``, with -1 behind its end."""

    item: np.ndarray
    term: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, words: list[np.ndarray], size: int) -> Phrases:
        """All runs of ``size`` words of each item; an item of fewer words is one phrase."""
        terms, code = np.unique(np.concatenate([np.zeros(0, np.int64), *words]), return_inverse=True)
        item, rows, low = [], [np.zeros((0, size), int)], 0
        for i, x in enumerate(words):
            own = np.append(code[low : low + len(x)], np.full(max(0, size - len(x)), -1))
            low += len(x)
            if len(x):
                rows.append(np.lib.stride_tricks.sliding_window_view(own, size))
                item += [i] * len(rows[-1])
        return cls(np.array(item, int), np.concatenate(rows), terms)


class Found(NamedTuple):
    """Phrases with their place; ``exact`` where each word stands where the phrase has it."""

    phrase: np.ndarray
    start: np.ndarray
    exact: np.ndarray


def search(block: Block, phrases: Phrases, slack: int) -> Iterator[Found]:
    """Places where all words of a phrase stand, each at most ``slack`` words from where the rarest one puts it."""
    at = np.minimum(np.searchsorted(block.terms, phrases.terms), max(0, len(block.terms) - 1))
    known = block.terms[at] == phrases.terms if len(block.terms) else np.zeros(len(at), bool)
    length = np.append(np.where(known, block.ends[at + 1] - block.ends[at], 0) if len(block.terms) else np.zeros(len(at), int), np.iinfo(np.int64).max)
    chosen = np.flatnonzero((length[phrases.term] > 0).all(axis=1))
    if not len(chosen):
        return
    begin = np.cumsum(length[:-1]) - length[:-1]
    from_list = np.repeat(np.where(known, block.ends[at], 0) - begin, length[:-1]) + np.arange(length[:-1].sum())
    keys = np.repeat(np.arange(len(at)), length[:-1]) << 32 | block.places[from_list].astype(np.int64) + FREE
    rarest = np.argsort(length[phrases.term[chosen]], axis=1, kind="stable")
    lead = phrases.term[chosen, rarest[:, 0]]
    slices = np.cumsum(length[lead]) // SLICE
    for low, high in zip(*(np.searchsorted(slices, np.unique(slices), side) for side in ("left", "right"))):
        n = length[lead[low:high]]
        row = np.repeat(np.arange(low, high), n)
        start = keys[np.repeat(begin[lead[low:high]] - np.cumsum(n) + n, n) + np.arange(n.sum())] & 0xFFFFFFFF
        start -= rarest[row, 0]
        exact = np.ones(len(row), bool)
        for k in range(1, phrases.term.shape[1]):
            term = phrases.term[chosen[row], rarest[row, k]]
            wanted = np.maximum(term, 0) << 32 | start + rarest[row, k]
            near = keys[np.minimum(np.searchsorted(keys, wanted - slack), len(keys) - 1)]
            same = keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] == wanted if slack else near == wanted
            exact &= same | (term < 0)
            left = (term < 0) | (near >= wanted - slack) & (near <= wanted + slack)
            row, start, exact = row[left], start[left], exact[left]
        yield Found(chosen[row], start - FREE, exact)


def _merged(block: Block, phrases: Phrases, found: Found, slack: int) -> tuple[np.ndarray, ...]:
    """Document, item, exactness, first word and end of the passages that phrases of one item cover."""
    doc = np.searchsorted(block.first, found.start + slack, "right") - 1
    size = (phrases.term[found.phrase] >= 0).sum(axis=1)
    item = phrases.item[found.phrase]
    low = np.clip(found.start - block.first[doc], 0, block.n_words[doc])
    high = np.clip(found.start - block.first[doc] + size, 0, block.n_words[doc])
    order = np.lexsort((low, found.exact, item, doc))
    doc, item, exact, low, high = (x[order] for x in (doc, item, found.exact, low, high))
    group = np.cumsum(np.append(True, (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (exact[1:] != exact[:-1]))[: len(doc)])
    reach = np.maximum.accumulate(high + group * (1 << 32)) - group * (1 << 32)
    new = np.flatnonzero(np.append(True, (group[1:] != group[:-1]) | (low[1:] > reach[:-1]))[: len(doc)])
    last = np.append(new[1:], len(doc))[: len(new)] - 1
    return doc[new], item[new], exact[new], low[new], reach[last]


def build_index(docs: DataFrame) -> DataFrame:
    """The stored index of ``docs`` (``doc_id``, ``text``), a row per block of texts.

    ASCII letters count in either case; words are runs of letters, digits and non-ASCII characters.
    Null texts have no words. Rows that share an id, or have none, stay separate documents.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in pieces(batches):
            block = index_texts(texts_of(batch.column("text")))
            columns = [batch.column("doc_id"), pa.array(block.n_words, pa.int32()), pa.array(block.first, pa.int32()), block.terms, pa.array(block.ends, pa.int32()), pa.array(block.places, pa.int32())]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x)) for x in columns]
            yield pa.RecordBatch.from_arrays([pa.array([number]), *lists], ["block", "doc_ids", *Block._fields])
            number += 1

    return stored(docs.select("doc_id", "text").mapInArrow(run, _INDEX), "phrase-index", row_group_bytes=ROW_GROUP_BYTES)


def find_phrases(index: DataFrame, items: DataFrame, size: int = 10, slack: int = 3) -> DataFrame:
    """Passages of ``items`` (``item_id``, ``text``) in the indexed documents.

    A phrase is ``size`` neighbouring words of an item, or all of its words if there are fewer. The
    result has a row per passage of a document (``block`` and ``doc``, its number there) that phrases
    of one item cover without a gap, from word ``low`` to before word ``high``. With ``exact``, the
    words are those of the item; otherwise each of them stands at most ``slack`` words from its place.

    The items are searched in portions of about ``PORTION_WORDS`` words, and only one portion at a
    time is in memory, so the test set may have any size. Null and empty items have no phrases.
    """
    if size + 2 * slack >= FREE:
        raise ValueError(f"size + 2 * slack must be under {FREE}")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = texts_of(batch.column("text"))
            words = spans(texts, GAP)
            terms = pa.array(hashes(texts.data, words.start, words.end).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.ListArray.from_arrays(pa.array(words.first, pa.int32()), terms)], ["item_id", "terms"])

    terms = stored(items.select("item_id", "text").mapInArrow(split, "item_id bigint, terms array<bigint>").where(F.size("terms") > 0), "test-terms")
    total = terms.agg(F.sum(F.size("terms"))).first()[0] or 0
    portions = -(-total // PORTION_WORDS)
    found = index.sparkSession.createDataFrame([], _MATCHES)
    for k in range(portions):
        portion = terms.where(F.pmod(F.xxhash64("item_id", "terms"), F.lit(portions)) == k).toArrow()
        phrases = Phrases.of([np.array(x.as_py(), np.int64) for x in portion["terms"]], size)
        found = found.union(index.mapInArrow(_search_blocks(phrases, portion["item_id"].combine_chunks(), slack), _MATCHES))
    return found


def _search_blocks(phrases: Phrases, item_ids: pa.Array, slack: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = Block(*(batch.column(name)[i].values.to_numpy() for name in Block._fields))
                for found in search(block, phrases, slack):
                    doc, item, exact, low, high = _merged(block, phrases, found, slack)
                    columns = [pa.array(np.full(len(doc), batch.column("block")[i].as_py())), pa.array(doc, pa.int32()), item_ids.take(pa.array(item)), pa.array(exact), pa.array(low, pa.int32()), pa.array(high, pa.int32())]
                    yield pa.RecordBatch.from_arrays(columns, ["block", "doc", "item_id", "exact", "low", "high"])

    return run


def mark_contaminated(docs: DataFrame, items: DataFrame, size: int = 10, slack: int = 3) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit`` (words in phrases of items), ``items`` and
    ``near_items``, the ids of items whose phrases stand there word for word, or nearly.

    Repeated documents each have a row. An item without id counts for ``n_hit`` but is not listed.
    """
    index = build_index(docs)
    found = find_phrases(index, items, size, slack)
    passages = F.array_sort(F.collect_set(F.when(F.col("exact"), F.struct("low", "high"))))
    start = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("reach"))
    covered = F.aggregate(
        "passages",
        start,
        lambda done, x: F.struct((done["hit"] + F.greatest(F.lit(0), x["high"] - F.greatest(x["low"], done["reach"]))).alias("hit"), F.greatest(done["reach"], x["high"]).alias("reach")),
    )["hit"]
    hits = found.groupBy("block", "doc").agg(
        passages.alias("passages"), F.collect_set(F.when(F.col("exact"), F.col("item_id"))).alias("items"), F.collect_set("item_id").alias("near_items")
    )
    texts = index.select("block", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("doc", "text"))
    nothing = F.array().cast("array<bigint>")
    return texts.join(hits, ["block", "doc"], "left").select(
        F.col("text.doc_ids").alias("doc_id"),
        F.col("text.n_words").cast("long").alias("n_words"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", nothing).alias("items"),
        F.coalesce("near_items", nothing).alias("near_items"),
    )
