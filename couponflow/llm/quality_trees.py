"""Quality scores: histogram gradient-boosted trees over statistics of the whole text."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame

from couponflow.llm.learn import gather, labelled, with_columns
from couponflow.llm.text import SAME, Texts, byte_class, hashes, lines, per_text, spans, windows
from couponflow.llm.trees import Trees, fit_trees, margins, sigmoid

_CLASSES = [
    byte_class(bytes(range(65, 91))),
    byte_class(b"0123456789"),
    byte_class(b"#*$%&|<>"),
    byte_class(b".,;:"),
    byte_class(b"!?"),
    byte_class(b"\n"),
    byte_class(bytes(range(128, 256))),
]


def _repeats(values: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text: values that occurred before in it, and the count of its most frequent one."""
    _, first, counts = np.unique(per_text(values, owner), return_index=True, return_counts=True)
    most = np.zeros(texts)
    np.maximum.at(most, owner[first], counts)
    return np.bincount(owner[first], counts - 1, texts), most


def quality_statistics(texts: Texts) -> np.ndarray:
    """One row per text: length, shares of byte classes, word and line lengths, capitalised words,
    and shares of repeated words, word triples and lines. Empty text: zeros."""
    data, offsets = texts
    count, size = len(offsets) - 1, np.maximum(1, np.diff(offsets))
    words, rows = spans(texts), lines(texts)
    found, owner = hashes(data, words.start, words.end, SAME), words.owner
    total, row_total = np.maximum(1, np.diff(words.first)), np.maximum(1, np.diff(rows.first))
    length = (words.end - words.start).astype(float)
    mean = np.bincount(owner, length, count) / total
    spread = np.sqrt(np.maximum(0, np.bincount(owner, length**2, count) / total - mean**2))
    upper = np.concatenate([[0], np.cumsum(_CLASSES[0][data])])
    shouted = (upper[words.end] - upper[words.start]) * 2 > length
    again, most = _repeats(found, owner, count)
    triples, at = windows(found, 3), owner[: max(0, len(owner) - 2)]
    whole = at == owner[2:]
    triple_again, _ = _repeats(triples[whole], at[whole], count)
    next_same = (found[1:] == found[:-1]) & (owner[1:] == owner[:-1])
    line_again, _ = _repeats(hashes(data, rows.start, rows.end, SAME), rows.owner, count)
    return np.stack(
        [
            np.log1p(np.diff(words.first)),
            *(texts.counts(table[data]) / size for table in _CLASSES),
            mean,
            spread,
            np.bincount(owner[shouted], minlength=count) / total,
            again / total,
            most / total,
            triple_again / total,
            np.bincount(owner[1:][next_same], minlength=count) / total,
            line_again / row_total,
            total / row_total,
        ],
        axis=1,
    )


class QualityTrees(NamedTuple):
    trees: Trees

    def score(self, texts: Texts) -> np.ndarray:
        return sigmoid(margins(self.trees, quality_statistics(texts)))


def fit_quality_trees(docs: DataFrame, labels: DataFrame, learn: Column | None = None, rows: int = 20_000) -> QualityTrees:
    """Fit on at most ``rows`` labelled documents (``labels.quality``, 1 is good). ``learn`` limits
    the ids to learn from. Without labels, scores are 0.5."""
    sample = labelled(docs, labels, "quality", learn, rows)
    return QualityTrees(fit_trees(*gather(sample, lambda texts, _: quality_statistics(texts))))


def score_quality(docs: DataFrame, model: QualityTrees) -> DataFrame:
    """``docs`` with ``score``, the chance that the whole text is good; null and empty texts too."""
    return with_columns(docs, lambda texts: [model.score(texts)], "score double")
