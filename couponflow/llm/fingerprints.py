"""Document fingerprints from terms of middling rarity, hashed in randomised subsets of the lexicon."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from couponflow.llm.ngram_join import ngram_sets
from couponflow.llm.storage import stored
from couponflow.llm.text import Texts, hashes, mix, per_text, pieces, spans, texts_of, windows

#: Terms are kept if they stand in this share of the documents, inverse document frequencies from 3.9 to 9.2, and in so many documents at least.
MIN_SHARE, MAX_SHARE, LEAST_DOCS = 1e-4, 0.02, 3
#: The band is a table of so many bits, whatever the size of the corpus. Terms share them by hash.
SLOT_BITS = 24
#: Subsets of the lexicon at each rate, and hexadecimal digits that each one's hash takes.
SUBSETS, DIGITS = 64, 3
_EMPTY = "." * DIGITS
#: Two texts are compared by all their terms if one has a smaller share of its terms in the band.
LEAST_IN_BAND = 0.2
#: Near copies are found by this many keys, each made of so many smallest hashes of word triples.
KEYS, KEY_HASHES = 16, 3
_ORDERS = mix(np.arange(1, KEYS * KEY_HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def _terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct terms of each text, sorted within it, and the text of each."""
    words = spans(texts)
    found, owner = hashes(texts.data, words.start, words.end), words.owner
    order = np.argsort(per_text(found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], owner[new]


def _subset_hashes(term: np.ndarray, owner: np.ndarray, count: int) -> list[str]:
    """The hashes of each text's subsets at two rates.

    A term falls into one of ``SUBSETS`` subsets, and stays in their thinned versions with half
    the chance at each rate. A text shows the two rates at which its subsets hold about one term
    or half a term each, so texts of similar length can be compared and an edit changes only
    the subsets of the terms that it touches.
    """
    total = np.bincount(owner, minlength=count)
    rate = np.ceil(np.log2(np.maximum(1, total / SUBSETS))).astype(int)
    low = term & np.uint64((1 << 32) - 1)
    depth = np.where(low == 0, 32, np.log2((low & (~low + np.uint64(1))).astype(float), where=low > 0, out=np.zeros(len(low)))).astype(int)
    subset = ((term >> np.uint64(33)) % np.uint64(SUBSETS)).astype(int)
    parts = []
    for step in range(2):
        inside = depth >= rate[owner] + step
        sums = np.zeros(count * SUBSETS, np.uint64)
        np.add.at(sums, owner[inside] * SUBSETS + subset[inside], mix(term[inside]))
        parts.append(sums.reshape(count, SUBSETS))
    show = lambda sums: "".join(f"{x >> 52:03x}" if x else _EMPTY for x in sums)
    return [f"{r:x}:{show(a)}:{show(b)}" for r, a, b in zip(rate.tolist(), parts[0].tolist(), parts[1].tolist())]


class Lexicon(NamedTuple):
    """A bit for each slot of term hashes, set if its terms lie in the band."""

    kept: np.ndarray

    def holds(self, term: np.ndarray) -> np.ndarray:
        slot = term >> np.uint64(64 - SLOT_BITS)
        return (self.kept[(slot >> np.uint64(6)).astype(int)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)

    def fingerprints(self, texts: Texts) -> list[str]:
        """One fingerprint per text: hashes of its terms in the band, then of all its terms, and
        before them whether the band holds enough of them to tell texts apart."""
        count = len(texts.offsets) - 1
        term, owner = _terms(texts)
        band = self.holds(term)
        enough = np.bincount(owner[band], minlength=count) >= LEAST_IN_BAND * np.bincount(owner, minlength=count)
        parts = _subset_hashes(term[band], owner[band], count), _subset_hashes(term, owner, count)
        return [f"{int(e)}|{chosen}|{every}" for e, chosen, every in zip(enough, *parts)]


def likeness(left: str, right: str) -> float:
    """Share of equal hashes among the subsets that hold terms of either text, over the rates that
    both fingerprints show; 0 if their lengths are too far apart to share one. Both texts count by
    their terms in the band, or both by all their terms where the band holds too few of either."""
    if left == right:
        return 1.0
    left, right = left.split("|"), right.split("|")
    part = 1 if left[0] == right[0] == "1" else 2
    (a, *x), (b, *y) = left[part].split(":"), right[part].split(":")
    shift = int(a, 16) - int(b, 16)
    if abs(shift) > 1:
        return 0.0
    common = [(x[0], y[1])] if shift == 1 else [(x[1], y[0])] if shift == -1 else list(zip(x, y))
    pairs = [(p[i : i + DIGITS], q[i : i + DIGITS]) for p, q in common for i in range(0, len(p), DIGITS)]
    held = [p == q for p, q in pairs if p != _EMPTY or q != _EMPTY]
    return sum(held) / len(held) if held else 0.0


def copy_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """``KEYS`` hashes of each text that has words, and the text of each. Texts that share most of
    their word triples are likely to share a key, others are not."""
    sets = ngram_sets(texts, 3)
    filled = np.flatnonzero(sets.size)
    if not len(filled):
        return np.zeros(0, np.uint64), filled
    least = [np.minimum.reduceat(sets.gram * order, sets.first[filled]) for order in _ORDERS]
    keys = [windows(np.array(least[k : k + KEY_HASHES]).T.ravel(), KEY_HASHES)[::KEY_HASHES] for k in range(0, len(least), KEY_HASHES)]
    return np.concatenate([mix(key + np.uint64(k)) for k, key in enumerate(keys)]), np.tile(filled, KEYS)


def later_copies(docs: DataFrame) -> DataFrame:
    """``doc_id`` of the documents that are copies or near copies of one with a smaller id, or have no words."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            key, owner = copy_keys(texts_of(batch.column("text")))
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column("doc_id").take(pa.array(owner))], ["key", "doc_id"])

    first = docs.select("doc_id", "text").mapInArrow(find, "key bigint, doc_id bigint").groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    new = first.groupBy("doc_id").count().where(F.col("count") >= KEYS)
    return docs.select("doc_id").where("doc_id IS NOT NULL").distinct().join(new, "doc_id", "left_anti")


def learn_lexicon(docs: DataFrame) -> Lexicon:
    """Count in how many documents each term stands, and keep those within the band.

    Copies and near copies count as one document, so the terms of a text stay rare however often it
    was copied. A slot goes by its most frequent term: common terms never enter the band.
    """
    docs = docs.select("doc_id", "text").join(stored(later_copies(docs), "later-copies"), "doc_id", "left_anti")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            term, n = np.unique(_terms(texts_of(batch.column("text")))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(n)], ["term", "n"])

    terms = docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    total = docs.count()
    slots = terms.groupBy(F.shiftrightunsigned("term", 64 - SLOT_BITS).alias("slot")).agg(F.max("n").alias("n"))
    band = slots.where(F.col("n").between(max(LEAST_DOCS, MIN_SHARE * total), MAX_SHARE * total))
    found = band.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, int(slot & 63))")).alias("bits")).toArrow()
    kept = np.zeros(1 << SLOT_BITS - 6, np.uint64)
    kept[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return Lexicon(kept)


def fingerprint_versions(docs: DataFrame, lexicon: Lexicon, text: str, others: dict[str, str]) -> DataFrame:
    """Replace text columns by fingerprints, and compare those of ``others`` with the one of ``text``.

    ``others`` names each further text column and what to call it. The result has the remaining
    columns of ``docs``, ``fingerprint``, and for each name ``<name>_fingerprint`` and ``near_<name>``.
    """
    fields = [f for f in docs.schema.fields if f.name not in (text, *others)]
    added = ["fingerprint string", *(f"{name}_fingerprint string, near_{name} double" for name in others.values())]
    schema = StructType([*fields, *StructType.fromDDL(", ".join(added)).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            own = lexicon.fingerprints(texts_of(batch.column(text)))
            found = [pa.array(own)]
            for column in others:
                other = lexicon.fingerprints(texts_of(batch.column(column)))
                found += [pa.array(other), pa.array([likeness(x, y) for x, y in zip(own, other)])]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in fields), *found], schema.names)

    return docs.mapInArrow(run, schema)
