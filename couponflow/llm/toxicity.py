"""Toxicity scores: gradient-boosted trees over a few dense features, calibrated isotonically."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponflow.llm.learn import gather, labelled, with_columns
from couponflow.llm.text import LOWER, Spans, Texts, byte_class, hashes, per_text, pieces, spans, texts_of
from couponflow.llm.trees import Trees, fit_trees, margins

#: Abusive words by kind, and words that address the reader; lower case, English, German, French, Spanish.
INSULTS = "idiot idiots moron morons loser losers clown clowns scum imbecile jerk fool dumbass bastard bitch asshole retard idiotin trottel depp arschloch hurensohn connard salope abruti crétin gilipollas imbécil cabrón estúpido".split()
CONTEMPT = "stupid pathetic worthless disgusting trash garbage dumb vile filthy useless ugly hate hateful dumm widerlich wertlos abschaum minable dégoûtant inútil asqueroso basura".split()
PROFANITY = "fuck fucking fucked shit shitty crap damn piss scheiße verdammt merde putain mierda joder puta".split()
THREATS = "kill die hurt destroy murder burn töten umbringen tuer crever matar morir".split()
SECOND_PERSON = "you your yours yourself youre u ur du dich dir dein deine tu te toi ton vous tú ti usted".split()

#: Lengths in bytes of the word beginnings that can enter the learned lexicon beside whole words.
STEMS = (4, 5)

_LETTER = byte_class(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
_DIGIT = byte_class(b"0123456789")
_UPPER = byte_class(bytes(range(65, 91)))
_MARK = byte_class(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
_SHOUT = byte_class(b"!?")
#: Digits and signs that stand for letters in disguised words.
_LOOKALIKE = LOWER.copy()
_LOOKALIKE[list(b"013457@$!")] = list(b"oieastasi")
_DISGUISE = _LETTER | _DIGIT | byte_class(b"@$!")


def _word_kinds() -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of all listed words, and the kind of each: 1 to 4, 5 for second person."""
    kinds = (INSULTS, CONTEMPT, PROFANITY, THREATS, SECOND_PERSON)
    joined = [w.encode() for words in kinds for w in words]
    sizes = np.array([len(w) for w in joined])
    ends = np.cumsum(sizes)
    found = hashes(np.frombuffer(b"".join(joined), np.uint8), ends - sizes, ends)
    order = np.argsort(found)
    return found[order], np.repeat(np.arange(1, 6), [len(words) for words in kinds])[order]


_WORDS, _KINDS = _word_kinds()
_ABUSE = [w.encode() for w in INSULTS + CONTEMPT + PROFANITY if len(w) > 3]


def _look_up(found: np.ndarray, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each hash, 0 where it is not among the sorted keys."""
    if not len(keys):
        return np.zeros(len(found), values.dtype)
    at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
    return np.where(keys[at] == found, values[at], 0)


def _spelled(data: np.ndarray, words: Spans, owner: np.ndarray) -> np.ndarray:
    """Abusive words per text that are written letter by letter, as in ``i d i o t``."""
    start, end = words.start, words.end
    found = np.zeros(len(words.first) - 1)
    single = end - start == 1
    linked = single[1:] & single[:-1] & (owner[1:] == owner[:-1]) & (start[1:] - end[:-1] <= 2)
    change = np.diff(np.concatenate([[0], linked, [0]]).astype(np.int8))
    low, high = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    for a, b in zip(low[high - low >= 3], high[high - low >= 3]):
        word = LOWER[data[start[a : b + 1]]].tobytes()
        found[owner[a]] += any(w in word for w in _ABUSE)
    return found


def _units(data: np.ndarray, words: Spans) -> list[np.ndarray]:
    """Hashes of the whole words and of their beginnings."""
    return [hashes(data, words.start, words.end), *(hashes(data, words.start, np.minimum(words.end, words.start + n)) + np.uint64(n) for n in STEMS)]


class Lexicon(NamedTuple):
    """Sorted hashes of words and word beginnings, and in how many toxic and other texts each stands."""

    unit: np.ndarray
    toxic: np.ndarray
    other: np.ndarray
    toxic_texts: int
    other_texts: int

    def telling(self, units: np.ndarray, label: np.ndarray | float = np.nan) -> np.ndarray:
        """Units over twenty times as frequent in toxic texts, seen in two of them at least. A text
        of the learned sample passes its label, and does not count as evidence about itself."""
        at = np.minimum(np.searchsorted(self.unit, units), max(0, len(self.unit) - 1))
        if not len(self.unit):
            return np.zeros(len(units), bool)
        toxic, other = self.toxic[at] - (label == 1), self.other[at] - (label == 0)
        return (self.unit[at] == units) & (toxic >= 2) & (toxic * (self.other_texts + 1) > 20 * (other + 0.5) * (self.toxic_texts + 1))


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Count words and word beginnings by label; those of fewer than three toxic texts are left out.

    The sample has a bounded number of rows, so the lexicon stays small.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts, label = texts_of(batch.column("text")), batch.column("label").to_numpy(zero_copy_only=False)
            words = spans(texts, ~_LETTER)
            found, owner = np.concatenate(_units(texts.data, words)), np.tile(words.owner, 1 + len(STEMS))
            _, first = np.unique(per_text(found, owner), return_index=True)
            unit, at = np.unique(found[first], return_inverse=True)
            toxic = np.bincount(at, label[owner[first]], len(unit)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(unit.view(np.int64)), pa.array(toxic), pa.array(np.bincount(at, minlength=len(unit)) - toxic)], ["unit", "toxic", "other"])

    sizes = {int(r["label"]): r["count"] for r in sample.groupBy("label").count().collect()}
    found = (
        sample.mapInArrow(count, "unit bigint, toxic bigint, other bigint")
        .groupBy("unit")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where((F.col("toxic") >= 3) & (F.col("toxic") * (sizes.get(0, 0) + 1) > 20 * F.col("other") * (sizes.get(1, 0) + 1)))
        .toArrow()
    )
    unit = found["unit"].to_numpy().view(np.uint64)
    order = np.argsort(unit)
    return Lexicon(unit[order], found["toxic"].to_numpy()[order], found["other"].to_numpy()[order], sizes.get(1, 0), sizes.get(0, 0))


def toxicity_features(texts: Texts, lexicon: Lexicon, label: np.ndarray | None = None) -> np.ndarray:
    """One row per text: counts and densities of listed and learned abusive words, how many listed
    ones stand within five words of a word that addresses the reader, disguised and spelled-out
    words, capitals, punctuation. Empty text: zeros. ``label`` is given for learned texts only."""
    data, offsets = texts
    count = len(offsets) - 1
    words, masked = spans(texts, ~_LETTER), spans(texts, ~_DISGUISE)
    owner, units = words.owner, _units(data, words)
    kind = _look_up(units[0], _WORDS, _KINDS)
    by_text = lambda marked: np.bincount(owner[marked], minlength=count)
    kinds = [by_text(kind == k) for k in range(1, 5)]
    abuse = (kind > 0) & (kind < 4)
    you = np.concatenate([[0], np.cumsum(kind == 5)])
    at = np.flatnonzero(abuse)
    aimed = at[you[np.minimum(at + 6, words.first[owner[at] + 1])] > you[np.maximum(at - 5, words.first[owner[at]])]]
    hidden = _look_up(hashes(data, masked.start, masked.end, _LOOKALIKE), _WORDS, _KINDS)
    disguised = np.maximum(0, np.bincount(masked.owner[(hidden > 0) & (hidden < 4)], minlength=count) - by_text(abuse))
    own = np.nan if label is None else label[owner]
    learned = by_text(np.logical_or.reduce([lexicon.telling(unit, own) for unit in units]))
    total, size = np.maximum(1, np.diff(words.first)), np.maximum(1, np.diff(offsets))
    digit, inside = _DIGIT[data], np.zeros(len(data), bool)
    inside[1:-1] = digit[1:-1] & _LETTER[data[:-2]] & _LETTER[data[2:]]
    spelled = _spelled(data, words, owner)
    every = sum(kinds[:3]) + disguised + spelled
    rates = [texts.counts(table[data]) / size for table in (_UPPER, _MARK, _SHOUT)]
    return np.stack(
        [every, 100 * every / total, *kinds, learned, 100 * learned / total, np.bincount(owner[aimed], minlength=count), disguised, spelled, texts.counts(inside) / total, *rates],
        axis=1,
    ).astype(float)


def isotonic(margin: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps from margins to chances: neighbours are pooled until no mean falls."""
    blocks: list[list[float]] = []
    for x, y in sorted(zip(margin.tolist(), labels.tolist())):
        blocks.append([x, x, y, 1.0])
        while len(blocks) > 1 and (blocks[-2][2] * blocks[-1][3] >= blocks[-1][2] * blocks[-2][3] or blocks[-2][1] == blocks[-1][0]):
            high, low = blocks.pop(), blocks[-1]
            blocks[-1] = [low[0], high[1], low[2] + high[2], low[3] + high[3]]
    points = [(x, (y + 0.01) / (n + 0.02)) for low, high, y, n in blocks for x in (low, high)]
    return np.array([x for x, _ in points]), np.maximum.accumulate([y for _, y in points]) if points else np.zeros(0)


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    trees: Trees
    margin: np.ndarray
    chance: np.ndarray

    def score(self, texts: Texts) -> np.ndarray:
        margin = margins(self.trees, toxicity_features(texts, self.lexicon))
        if not len(self.margin):
            return np.full(len(margin), 0.5)
        # a little of the margin keeps the order within a step
        return 0.999 * np.interp(margin, self.margin, self.chance) + 0.001 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column | None = None, rows: int = 20_000) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents (``labels.toxic``): all of them extend the
    lexicon, four fifths grow the trees, the rest calibrate them. ``learn`` limits the ids to learn
    from. Without labels, every score is 0.5."""
    sample = labelled(docs, labels, "toxic", learn, rows)
    lexicon = learn_lexicon(sample)
    values, known = gather(sample, lambda texts, label: toxicity_features(texts, lexicon, label))
    held = np.arange(len(known)) % 5 == 4
    trees = fit_trees(values[~held], known[~held])
    return ToxicityModel(lexicon, trees, *isotonic(margins(trees, values[held]), known[held]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, the chance that the whole text is toxic; null and empty texts too."""
    return with_columns(docs, lambda texts: [model.score(texts)], "score double")
