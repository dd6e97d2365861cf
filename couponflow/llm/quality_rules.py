"""Quality rules: counts with fixed limits, and a hashed n-gram logistic regression behind them."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponflow.llm.learn import labelled, with_columns
from couponflow.llm.text import SAME, SPACE, Spans, Texts, byte_class, hashes, lines, per_text, pieces, spans, texts_of, windows
from couponflow.llm.trees import sigmoid

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Texts with a lower chance of being good are not kept.
KEEP_FROM = 0.3
#: Number of weights; n-grams share them by hash.
DIMENSIONS = 1 << 14

_SYMBOL = byte_class(b"#*$%&|<>")
_FURTHER_BYTE = byte_class(bytes(range(128, 192)))


def base_counts(texts: Texts, words: Spans) -> list[np.ndarray]:
    """Per text: words, code points in words, symbols, repeated lines, and words that lie in
    five-word windows found twice or more in the text."""
    data, offsets = texts
    count, owner = len(offsets) - 1, words.owner
    rows = lines(texts)
    full = np.searchsorted(words.start, rows.end) > np.searchsorted(words.end, rows.start, "right")
    line = per_text(hashes(data, rows.start, rows.end, SAME), rows.owner)[full]
    _, first = np.unique(line, return_index=True)
    repeated_lines = np.bincount(rows.owner[full], minlength=count) - np.bincount(rows.owner[full][first], minlength=count)
    grams = windows(hashes(data, words.start, words.end, SAME), 5)
    at = np.flatnonzero(owner[: len(grams)] == owner[len(owner) - len(grams) :])
    _, inverse, times = np.unique(per_text(grams[at], owner[at]), return_inverse=True, return_counts=True)
    edge = np.zeros(len(owner) + 1, int)
    found = at[times[inverse] > 1]
    np.add.at(edge, found, 1)
    np.add.at(edge, found + 5, -1)
    covered = np.cumsum(edge)[:-1] > 0
    return [
        np.diff(words.first),
        texts.counts(~SPACE[data] & ~_FURTHER_BYTE[data]),
        texts.counts(_SYMBOL[data]),
        repeated_lines,
        np.bincount(owner[covered], minlength=count),
    ]


def _grams(texts: Texts, words: Spans) -> list[tuple[np.ndarray, np.ndarray]]:
    """Dimension and text of every word, word pair, and run of four bytes."""
    data, offsets = texts
    found, owner = hashes(data, words.start, words.end), words.owner
    pairs = windows(found, 2)
    same = owner[: len(pairs)] == owner[len(owner) - len(pairs) :]
    runs = np.zeros(max(0, len(data) - 3), np.uint32)
    for k in range(4):
        runs = (runs << np.uint32(8)) | data[k : k + len(runs)]
    start = np.minimum(np.arange(len(runs)), len(data))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = text[start] == text[start + 3] if len(runs) else np.zeros(0, bool)
    bits = DIMENSIONS.bit_length() - 1
    return [
        ((found >> np.uint64(64 - bits)).astype(np.int32), owner),
        ((pairs[same] >> np.uint64(64 - bits)).astype(np.int32), owner[: len(pairs)][same]),
        ((runs[inside] * np.uint32(2654435761) >> np.uint32(32 - bits)).astype(np.int32), text[start][inside]),
    ]


def ngram_shares(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, dimension and share of each n-gram dimension that a text has; a kind of n-gram sums to 1."""
    cells = [np.zeros(0, np.int64)]
    shares = [np.zeros(0)]
    for dimension, owner in _grams(texts, spans(texts)):
        cell, times = np.unique(owner * DIMENSIONS + dimension, return_counts=True)
        cells.append(cell)
        shares.append(times / np.bincount(owner, minlength=len(texts.offsets) - 1)[cell // DIMENSIONS])
    cell, at = np.unique(np.concatenate(cells), return_inverse=True)
    return cell // DIMENSIONS, cell % DIMENSIONS, np.bincount(at, np.concatenate(shares), len(cell))


class QualityRules(NamedTuple):
    """Weights by dimension, and the line that turns margins into chances."""

    weights: np.ndarray
    slope: float
    offset: float

    def chance(self, texts: Texts, words: Spans) -> np.ndarray:
        count = len(texts.offsets) - 1
        margin = np.zeros(count)
        for dimension, owner in _grams(texts, words):
            margin += np.bincount(owner, self.weights[dimension], count) / np.maximum(1, np.bincount(owner, minlength=count))
        return sigmoid(self.slope * margin + self.offset)

    def measure(self, texts: Texts) -> list[np.ndarray]:
        words = spans(texts)
        counts = base_counts(texts, words)
        chance = self.chance(texts, words)
        failed = (counts[0] < MIN_WORDS) | (100 * counts[4] > MAX_REPEATED_PERCENT * counts[0])
        return [*counts, failed, chance, ~failed & (chance >= KEEP_FROM)]


def _descend(labels: np.ndarray, forward, backward, size: int, steps: int, rate: float) -> np.ndarray:
    """Logistic regression by gradient steps with momentum and per-weight scale."""
    weights, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        slope = backward(sigmoid(forward(weights)) - labels) / len(labels) + 1e-5 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def fit_quality_rules(docs: DataFrame, labels: DataFrame, learn: Column | None = None, rows: int = 4_000) -> QualityRules:
    """Fit on at most ``rows`` labelled documents (``labels.quality``, 1 is good): four fifths give
    the weights, the rest calibrate them. Without labels of both kinds, only the counts decide."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            text, dimension, share = ngram_shares(texts_of(batch.column("text")))
            ends = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (dimension.astype(np.int32), share.astype(np.float32))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), *lists], ["doc_id", "label", "dimension", "share"])

    found = labelled(docs, labels, "quality", learn, rows).mapInArrow(measure, "doc_id bigint, label double, dimension array<int>, share array<float>").toArrow().sort_by("doc_id")
    known = found["label"].to_numpy()
    held = np.arange(len(known)) % 5 == 4
    if len(np.unique(known[~held])) < 2:
        return QualityRules(np.zeros(DIMENSIONS), 1.0, 10.0)
    lists = found["dimension"].combine_chunks()
    row = np.repeat(np.arange(len(known)), np.diff(lists.offsets.to_numpy()))
    dimension, share = lists.flatten().to_numpy(), found["share"].combine_chunks().flatten().to_numpy()
    scale = 1 / np.sqrt(np.bincount(dimension, share.astype(float) ** 2, DIMENSIONS) / len(known) + 1e-8)
    share = share * scale[dimension]
    used = ~held[row]
    learned_row, learned_dimension, learned_share = row[used], dimension[used], share[used]
    weights = _descend(
        np.where(held, 0.5, known),
        lambda w: np.where(held, 0.0, np.bincount(learned_row, learned_share * w[learned_dimension], len(known))),
        lambda error: np.bincount(learned_dimension, learned_share * error[learned_row], DIMENSIONS),
        DIMENSIONS,
        steps=60,
        rate=0.003,
    )
    margin = np.bincount(row, share * weights[dimension], len(known))[held]
    # one imagined row of each label keeps the line finite where the labels separate
    line = np.stack([np.append(margin, [margin.max(initial=0), margin.min(initial=0)]), np.ones(len(margin) + 2)])
    slope, offset = _descend(np.append(known[held], [0, 1]), lambda w: w @ line, lambda error: line @ error, 2, steps=2000, rate=0.02)
    return QualityRules(weights * scale, max(slope, 0.0), offset)


def apply_quality_rules(docs: DataFrame, model: QualityRules) -> DataFrame:
    """``docs`` with the base counts, ``base_failed``, the calibrated ``chance`` that the text is
    good, and ``kept``. A text of fewer than ten words, also a null or empty one, fails."""
    added = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, chance double, kept boolean"
    return with_columns(docs, model.measure, added)
