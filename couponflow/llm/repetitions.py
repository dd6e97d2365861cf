"""Find stretches of words that repeat many times over, on a grammar of the texts.

Re-Pair joins neighbours into pairs, the most frequent ones first, until each text is one symbol. All
pairs that do not get in each other's way are joined in one round, so there are few rounds. Each
symbol has one border, between its two parts. A stretch that repeats lies across the border of the
smallest symbol that holds it, so it is enough to look at borders, once for each different symbol,
and to carry what is found to all places of the symbol. Of the stretches of one period, those that
others contain are parts of them that a smaller symbol has cut off.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from couponflow.llm.text import SAME, hashes, mix, pieces, spans, texts_of

#: A stretch must be this long, in words and in periods.
MIN_WORDS = 6
MIN_PERIODS = 4
#: Bits of the number of counters for pairs, at most; pairs that share one are only joined in another order.
_COUNTER_BITS = 20
_BASE = 0x9E3779B97F4A7C15

_RUNS = "runs array<struct<start: bigint, length: bigint, period: bigint>>"


class Runs(NamedTuple):
    """Stretches ``low`` to ``high`` of words, ``period`` apart equal."""

    low: np.ndarray
    high: np.ndarray
    period: np.ndarray


class Symbols(NamedTuple):
    """A sequence of symbols; symbol i stands for the words from ``start[i]`` on, of text ``owner[i]``."""

    name: np.ndarray
    start: np.ndarray
    owner: np.ndarray


def join_pairs(symbols: Symbols) -> tuple[Symbols, np.ndarray]:
    """One round of Re-Pair: the shorter sequence, and which of its symbols are new.

    A pair is joined where it is more frequent, by powers of two, than the pairs that overlap it;
    between equals a hash decides, and in a row of one symbol every other pair is taken.
    """
    name, start, owner = symbols
    pair = mix(name[:-1] * np.uint64(_BASE) + name[1:])
    within = owner[:-1] == owner[1:]
    bits = min(_COUNTER_BITS, len(pair).bit_length() + 3)
    cell = (pair >> np.uint64(64 - bits)).astype(np.int64)
    times = np.bincount(cell[within], minlength=1 << bits)[cell]
    rank = np.where(within, (np.frexp(times.astype(np.float32))[1].astype(np.uint64) << np.uint64(57)) | (pair >> np.uint64(7)), np.uint64(0))
    around = np.concatenate([[np.uint64(0)], rank, [np.uint64(0)]])
    new = np.append(True, rank[1:] != rank[:-1])
    turn = np.arange(len(rank)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    joined = np.flatnonzero(within & (around[:-2] <= rank) & (around[2:] <= rank) & (turn % 2 == 0))
    name = name.copy()
    name[joined] = pair[joined]
    made = np.zeros(len(name), bool)
    made[joined] = True
    left = np.ones(len(name), bool)
    left[joined + 1] = False
    return Symbols(name[left], start[left], owner[left]), made[left]


class Borders:
    """Finds the stretches across a border, for words given as hashes."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self._power = np.multiply.accumulate(np.append(np.uint64(1), np.full(len(words), _BASE, np.uint64)))
        self._sums = np.append(np.uint64(0), np.cumsum(words * self._power[:-1]))

    def _repeats(self, low: np.ndarray, high: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether the words from ``low`` to ``high`` seem to have the period, by their hash."""
        first = self._sums[high - period] - self._sums[low]
        return first * self._power[period] == self._sums[high] - self._sums[low + period]

    def candidates(self, low: np.ndarray, border: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Symbol, period, and first and last word of repeats that begin or end at a border.

        A stretch of four periods across a border has two of them on one side.
        """
        found = []
        for side in (high - border, border - low):
            n = np.minimum(side // 2, (high - low) // MIN_PERIODS)
            symbol = np.repeat(np.arange(len(n)), n)
            period = np.arange(len(symbol)) - np.repeat(np.cumsum(n) - n, n) + 1
            at = border[symbol] - (0 if not found else 1)
            same = np.flatnonzero(self.words[at] == self.words[at + (period if not found else -period)])
            symbol, period = symbol[same], period[same]
            size = np.maximum(2 * period, -(-MIN_WORDS // 2))
            first = border[symbol] - (0 if not found else size)
            inside = (first >= low[symbol]) & (first + size <= high[symbol])
            symbol, period, first, size = (x[inside] for x in (symbol, period, first, size))
            good = self._repeats(first, first + size, period)
            found.append([x[good] for x in (symbol, period, first, first + size)])
        symbol, period, first, last = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((period, symbol))
        return symbol[order], period[order], first[order], last[order]

    def across(self, low: int, high: int, periods: np.ndarray, first: np.ndarray, last: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Longest stretches within ``low`` and ``high`` around the given repeats, shortest period first."""
        while len(periods):
            period, a, b = int(periods[0]), int(first[0]), int(last[0])
            differ = np.flatnonzero(self.words[low : high - period] != self.words[low + period : high]) + low
            k = np.searchsorted(differ, a)
            begin, end = differ[k - 1] + 1 if k else low, (differ[k] if k < len(differ) else high - period) + period
            if end >= b and end - begin >= max(MIN_WORDS, MIN_PERIODS * period):
                yield begin, end, period
            known = (periods % period == 0) & (first >= begin) & (last <= end)
            known[0] = True
            periods, first, last = periods[~known], first[~known], last[~known]


def find_runs(words: np.ndarray, owner: np.ndarray) -> Runs:
    """All longest stretches with their smallest period, ordered by start and period.

    ``words`` are hashes of the words of several texts; no stretch crosses from one text to another.
    """
    borders = Borders(words)
    symbols = Symbols(words, np.arange(len(words)), owner)
    found: list[np.ndarray] = [np.zeros((3, 0), int)]
    while len(symbols.name) and (symbols.owner[1:] == symbols.owner[:-1]).any():
        parts = symbols.start
        symbols, made = join_pairs(symbols)
        end = np.append(symbols.start[1:], len(words))
        large = np.flatnonzero(made & (end - symbols.start >= MIN_WORDS))
        _, at, same = np.unique(symbols.name[large], return_index=True, return_inverse=True)
        low, high = symbols.start[large[at]], end[large[at]]
        symbol, period, first, last = borders.candidates(low, parts[np.searchsorted(parts, low) + 1] if len(low) else low, high)
        cuts = np.flatnonzero(np.append(True, symbol[1:] != symbol[:-1])[: len(symbol)])
        places = np.argsort(same, kind="stable")
        ends = np.searchsorted(same[places], np.arange(len(at) + 1))
        for a, b in zip(cuts, np.append(cuts[1:], len(symbol))):
            k = symbol[a]
            starts = symbols.start[large[places[ends[k] : ends[k + 1]]]]
            for begin, stop, q in borders.across(int(low[k]), int(high[k]), period[a:b], first[a:b], last[a:b]):
                found.append(np.stack([starts + (begin - low[k]), starts + (stop - low[k]), np.full(len(starts), q)]))
    begin, stop, period = np.concatenate(found, axis=1)
    order = np.lexsort((-stop, begin, period))
    begin, stop, period = begin[order], stop[order], period[order]
    reach = np.maximum.accumulate(stop + period * (len(words) + 1))
    longest = np.append(True, stop[1:] + period[1:] * (len(words) + 1) > reach[:-1])[: len(stop)]
    order = np.flatnonzero(longest)[np.lexsort((period[longest], begin[longest]))]
    return Runs(begin[order], stop[order], period[order])


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed`` in place of ``text``; columns of these names go.

    A run is a stretch of at least ``MIN_WORDS`` words and ``MIN_PERIODS`` times its smallest period
    that no word next to it continues. ``runs`` has their first word, length and period in words,
    by start and period. ``collapsed`` keeps the words that no run contains after its first period,
    joined by single spaces. Null texts have no words. Rows are independent of each other.
    """
    docs = docs.drop("n_words", "runs", "collapsed")
    rest = [f for f in docs.schema.fields if f.name != "text"]
    schema = StructType([*rest, *StructType.fromDDL(f"n_words bigint, {_RUNS}, collapsed string").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = texts_of(batch.column("text"))
            words = spans(texts)
            runs = find_runs(hashes(texts.data, words.start, words.end, SAME), words.owner)
            edge = np.zeros(len(words.start) + 1, int)
            np.add.at(edge, runs.low + runs.period, 1)
            np.add.at(edge, runs.high, -1)
            kept = np.cumsum(edge)[:-1] == 0
            ends = np.searchsorted(runs.low, words.first)
            start = runs.low - np.repeat(words.first[:-1], np.diff(ends))
            lists = pa.StructArray.from_arrays([pa.array(x) for x in (start, runs.high - runs.low, runs.period)], ["start", "length", "period"])
            data, collapsed = texts.data.tobytes(), []
            for i in range(batch.num_rows):
                found = data[texts.offsets[i] : texts.offsets[i + 1]].split()
                if ends[i] < ends[i + 1]:
                    found = [found[k] for k in np.flatnonzero(kept[words.first[i] : words.first[i + 1]])]
                collapsed.append(b" ".join(found))
            columns = [pa.array(np.diff(words.first)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lists), pa.array(collapsed, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in rest), *columns], schema.names)

    return docs.mapInArrow(run, schema)
