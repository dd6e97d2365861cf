"""Words, lines and hashes of Arrow text columns as numpy arrays.

Everything works on the UTF-8 bytes of many texts at once. White space is the ASCII set
``\\x20 \\x09-\\x0D``, so a byte never needs decoding to find a word. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 21
_BLOCK = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def byte_class(members: bytes) -> np.ndarray:
    """Lookup table over the 256 byte values, true for the given ones."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


SPACE = byte_class(b" \t\n\v\f\r")
SAME = np.arange(256, dtype=np.uint8)
LOWER = SAME.copy()
LOWER[65:91] += 32


def _powers(base: int) -> np.ndarray:
    out = np.full(_BLOCK + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class Texts(NamedTuple):
    """Bytes of several texts, one after another; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def counts(self, marked: np.ndarray) -> np.ndarray:
        """How many of the marked bytes each text has."""
        return np.diff(np.searchsorted(np.flatnonzero(marked), self.offsets))


class Spans(NamedTuple):
    """Byte ranges in order; those of text i are ``first[i]:first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about two megabytes of text, and one whole text at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = (np.cumsum(sizes, dtype=np.int64) - sizes) // PIECE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            yield batch.slice(low, high - low)


def texts_of(column: pa.Array) -> Texts:
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return Texts(data[ends[0] : ends[-1]], ends - ends[0])


def spans(texts: Texts, gap: np.ndarray = SPACE) -> Spans:
    """Maximal runs of bytes that are not in ``gap``; none crosses from one text to the next."""
    data, offsets = texts
    inside = np.concatenate([[False], ~gap[data], [False]])
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    return Spans(start, end, np.searchsorted(start, offsets))


def lines(texts: Texts) -> Spans:
    """The lines of each text between its newlines, empty ones left out."""
    return spans(texts, byte_class(b"\n"))


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: np.ndarray = LOWER) -> np.ndarray:
    """A 64-bit hash of each byte range after mapping its bytes by ``fold``; ranges are in order.

    The hash is a polynomial over the bytes, read off running sums, so its cost does not depend on
    the length of the ranges.
    """
    codes = _CODES[fold]
    opened, closed, shift = (np.empty(len(start), np.uint64) for _ in range(3))
    total, scale, back = np.zeros(1, np.uint64), np.ones(1, np.uint64), np.ones(1, np.uint64)
    for low in range(0, len(data), _BLOCK):
        part = codes[data[low : low + _BLOCK]] * _POWERS[: min(_BLOCK, len(data) - low)] * scale
        sums = np.concatenate([total, total + np.cumsum(part)])
        i, j = np.searchsorted(start, [low, low + len(part)])
        opened[i:j] = sums[start[i:j] - low]
        shift[i:j] = _INVERSES[start[i:j] - low] * back
        i, j = np.searchsorted(end, [low + 1, low + len(part) + 1])
        closed[i:j] = sums[end[i:j] - low]
        total, scale, back = sums[-1:], scale * _POWERS[_BLOCK], back * _INVERSES[_BLOCK]
    return mix((closed - opened) * shift)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` neighbouring word hashes."""
    count = max(0, len(words) - size + 1)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + words[k : k + count]
    return mix(out)


def per_text(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes made different between texts, so that equal ones stem from one text."""
    return mix(values + (owner.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE))
