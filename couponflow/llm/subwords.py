"""Encode texts with a SentencePiece BPE vocabulary and decode them, long texts in parallel chunks.

A sequence of pieces is the encoding of its text exactly if the merges leave every two neighbours
apart. So the encoding is the best path through a lattice of pieces in which a step scores 0 where
the neighbours stay apart and minus infinity elsewhere. A long text is cut into chunks. Each chunk
gives a matrix of the best score from every state at its first border to every state at its last;
the max-plus product of these matrices is associative and tells the state of the best path at every
border. Then each chunk traces its own part of the path.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from couponflow.llm.storage import stored
from couponflow.llm.text import pieces

BLANK = "▁"
#: Characters of a chunk; longer texts are cut.
CHUNK_CHARS = 1 << 16
#: Most words and most pairs of pieces that a Python process remembers; rare words fill most of any larger store.
REMEMBERED = 1 << 17
#: Pieces that are written as text at once.
WRITTEN = 1 << 18

#: A place in a text and the piece that ends there; no piece at the start of a text.
State = tuple[int, int | None]
Matrix = dict[State, dict[State, float]]
START: State = (0, None)
END: State = (0, -1)


def combine(left: Matrix, right: Matrix) -> Matrix:
    """Max-plus product: the best score over all states at the shared border. Impossible steps are left out."""
    out: Matrix = {}
    for entry, middle in left.items():
        row: dict[State, float] = {}
        for state, score in middle.items():
            for end, more in right.get(state, {}).items():
                row[end] = max(row.get(end, -np.inf), score + more)
        out[entry] = row
    return out


class Vocabulary:
    """Pieces of a SentencePiece BPE model with byte fallback.

    Characters without a piece of their own are held as negative numbers until they are written as bytes.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        plain = [i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.piece = {i: model.id_to_piece(i) for i in plain}
        self.id = {piece: i for i, piece in self.piece.items()}
        self._size = {i: len(piece) for i, piece in self.piece.items()}
        self.score = {i: model.get_score(i) for i in plain}
        self.byte = {int(model.id_to_piece(i)[3:5], 16): i for i in range(len(model)) if model.is_byte(i)}
        self.longest = max(map(len, self.id))
        self._sizes: dict[str, list[int]] = {}
        for size in range(3, self.longest + 1):
            for end in {piece[-3:] for piece in self.id if len(piece) == size}:
                self._sizes.setdefault(end, []).append(size)
        self._apart: dict[int, bool] = {}
        self._histories: dict[int, tuple | None] = {}
        self._words: dict[str, bytes] = {}

    def _history(self, piece: int) -> tuple[list[tuple[str, float]], list[tuple[str, float]]] | None:
        """The piece's last part and its first part at every stage of its merges, latest first, each
        with the rank of the merge that ends it; None if the merges do not lead to the piece."""
        known = self._histories.get(piece, ())
        if known != ():
            return known
        parts, first, last = list(self.piece[piece]), [], []
        while len(parts) > 1:
            options = [(-self.score[i], k) for k in range(len(parts) - 1) if (i := self.id.get(parts[k] + parts[k + 1])) is not None]
            if not options:
                self._histories[piece] = None
                return None
            rank, k = min(options)
            if k == 0:
                first.append((parts[0], rank))
            if k == len(parts) - 2:
                last.append((parts[-1], rank))
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        whole = (parts[0], np.inf)
        self._histories[piece] = [whole, *reversed(last)], [whole, *reversed(first)]
        return self._histories[piece]

    def apart(self, left: int | None, right: int) -> bool:
        """Whether the merges leave these neighbours as they are: at no stage may the parts that
        touch form a piece of better rank than the merges that end them. The left one goes first on ties."""
        if right < 0:
            return True
        after = self._history(right)
        if left is None or left < 0 or after is None:
            return after is not None
        known = self._apart.get(left << 32 | right)
        if known is None:
            if len(self._apart) >= REMEMBERED:
                self._apart.clear()
            known = self._apart[left << 32 | right] = self._never_touch(self._history(left)[0], after[1])
        return known

    def _never_touch(self, left: list[tuple[str, float]], right: list[tuple[str, float]]) -> bool:
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            both = self.id.get(a + b)
            if both is not None and (rank := -self.score[both]) < a_ends and rank <= b_ends:
                return False
            a_began = left[i + 1][1] if i + 1 < len(left) else -1
            b_began = right[j + 1][1] if j + 1 < len(right) else -1
            if a_began == b_began == -1:
                return True
            if a_began > b_began:
                i += 1
            else:
                j += 1

    def walk(self, text: str, start: int, last: int | None, stop: int, begun: list[int | None] | None = None) -> list[int | None]:
        """For each place from ``start`` to ``stop``, the piece that ends there on the one path that
        leads to it after the piece ``last``; None where none does. ``begun`` holds the first places
        if they are known."""
        begun = begun or [None]
        ends = begun + [None] * (stop - start + 1 - len(begun))
        find, known, sizes, apart = self.id.get, self._apart.get, self._sizes.get, self.apart
        for length in range(len(begun), stop - start + 1):
            place = start + length
            for size in (1, 2, *sizes(text[place - 3 : place], ())):
                if size > length:
                    break
                piece = find(text[place - size : place])
                if piece is None:
                    if size > 1:
                        continue
                    piece = -1 - ord(text[place - 1])
                before = last if size == length else ends[length - size]
                if before is None:
                    if size < length:
                        continue
                    legal = apart(None, piece)
                elif (legal := known(before << 32 | piece)) is None:
                    legal = apart(before, piece)
                if legal:
                    ends[length] = piece
                    break
        return ends

    def size(self, piece: int) -> int:
        return 1 if piece < 0 else self._size[piece]

    def path(self, ends: list[int | None]) -> bytes:
        """Ids of the path to the last place, as 32-bit numbers."""
        found, place, sizes = [], len(ends) - 1, self._size
        while place:
            piece = ends[place]
            if piece >= 0:
                found.append(piece)
                place -= sizes[piece]
            else:
                found.extend(self.byte[b] for b in reversed(chr(-1 - piece).encode()))
                place -= 1
        return array("i", found[::-1]).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of texts whose blanks are marked, as 32-bit numbers. No piece holds a blank after another
        character, so each word with its leading blanks stands alone and can be remembered."""
        split = [re.findall(f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+", text) for text in texts]
        if len(self._words) >= REMEMBERED:
            self._words.clear()
        text, ends = "", [None]
        for word in sorted(set().union(*split).difference(self._words)):
            same = 0  # words in order share beginnings, and so the start of the walk
            for x, y in zip(text, word):
                if x != y:
                    break
                same += 1
            text, ends = word, self.walk(word, 0, None, len(word), ends[: same + 1])
            self._words[word] = self.path(ends)
        return [b"".join([self._words[word] for word in words]) for words in split]


def marked(text: str) -> str:
    """The text with a blank before it and all spaces marked; an empty text stays empty."""
    return (" " + text).replace(" ", BLANK) if text else ""


class Chunk(NamedTuple):
    """Part of a marked text with some context; its borders are the places ``low`` and ``high``.

    The chunk before ends with the piece that covers the character before ``low``, so pieces may
    reach past a border by less than the longest piece.
    """

    text: str
    low: int
    high: int
    first: bool
    last: bool

    def _words_inside(self, longest: int) -> tuple[int, int] | None:
        """First and last place that no piece can cross, out of reach of the borders' states."""
        found = [m.start() + 1 for m in re.finditer(f"[^{BLANK}](?={BLANK})", self.text) if self.low + longest <= m.start() + 1 < self.high]
        return (found[0], found[-1]) if found else None

    def _entries(self, vocabulary: Vocabulary) -> list[State]:
        if self.first:
            return [START]
        found = [(0, -1 - ord(self.text[self.low - 1]))] if self.text[self.low - 1] not in vocabulary.id else []
        for end in range(self.low, min(len(self.text), self.low + vocabulary.longest - 1) + 1):
            for start in range(max(0, end - vocabulary.longest), self.low):
                piece = vocabulary.id.get(self.text[start:end])
                if piece is not None:
                    found.append((end - self.low, piece))
        return found

    def _exits(self, vocabulary: Vocabulary, start: int, last: int | None) -> dict[State, float]:
        stop = len(self.text) if self.last else min(len(self.text), self.high + vocabulary.longest - 1)
        ends = vocabulary.walk(self.text, start, last, stop)
        if self.last:
            return {END: 0.0} if stop == start or ends[-1] is not None else {}
        at = lambda place: ends[place - start]
        return {(p - self.high, at(p)): 0.0 for p in range(max(start + 1, self.high), stop + 1) if at(p) is not None and p - vocabulary.size(at(p)) < self.high}

    def matrix(self, vocabulary: Vocabulary) -> Matrix:
        inside = self._words_inside(vocabulary.longest)
        entries = self._entries(vocabulary)
        if not inside:
            return {e: self._exits(vocabulary, self.low + e[0], e[1]) for e in entries}
        exits = self._exits(vocabulary, inside[1], None)
        return {e: exits for e in entries if vocabulary.walk(self.text, self.low + e[0], e[1], inside[0])[-1] is not None}

    def trace(self, vocabulary: Vocabulary, entry: State, end: State) -> bytes:
        """Ids of the chunk's part of the path, from after the entry's piece to the piece of ``end``."""
        start, stop = self.low + entry[0], len(self.text) if self.last else self.high + end[0]
        inside = self._words_inside(vocabulary.longest)
        if not inside:
            return vocabulary.path(vocabulary.walk(self.text, start, entry[1], stop))
        head = vocabulary.path(vocabulary.walk(self.text, start, entry[1], inside[0]))
        return head + vocabulary.encode([self.text[inside[0] : inside[1]]])[0] + vocabulary.path(vocabulary.walk(self.text, inside[1], None, stop))


def chunks(text: str, size: int, context: int) -> list[Chunk]:
    """Cut a marked text every ``size`` characters, each chunk with ``context`` characters around it."""
    cuts = [*range(0, len(text), size), len(text)]
    if len(cuts) > 2 and cuts[-1] - cuts[-2] < 2 * context:
        del cuts[-2]
    return [
        Chunk(text[max(0, a - context) : b + context], min(a, context), min(a, context) + b - a, a == 0, b == len(text))
        for a, b in zip(cuts, cuts[1:])
    ]


def border_states(matrices: list[Matrix]) -> list[State]:
    """State of the best path at every border of the chunks, the start and the end included."""
    before = [{START: {START: 0.0}}, *accumulate(matrices, combine)]
    states = [END]
    for scores, matrix in zip(before[-2::-1], reversed(matrices)):
        reached = scores[START]
        states.append(max((s for s in reached if states[-1] in matrix.get(s, {})), key=lambda s: reached[s] + matrix[s][states[-1]]))
    return states[::-1]


_LOADED: dict[str, Vocabulary] = {}


def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a model file, loaded once in a process."""
    if path not in _LOADED:
        _LOADED[path] = Vocabulary(path)
    return _LOADED[path]


def _lists(found: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))


def encode(docs: DataFrame, model: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``docs`` with its ``text`` replaced by ``ids``, the pieces of the whole text; columns of that name go.

    ``model`` is the path of a SentencePiece BPE model, which every executor can read. A null or
    empty text has no ids. Texts of more than ``chunk_chars`` characters are cut, so that one text
    keeps many tasks busy.
    """
    docs = docs.drop("ids")
    rest = [f for f in docs.schema.fields if f.name != "text"]
    schema = StructType([*rest, *StructType.fromDDL("ids array<int>").fields])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(model)
        for batch in pieces(batches):
            ids = _lists(words.encode([marked(t.as_py() or "") for t in batch.column("text")]))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in rest), ids], schema.names)

    length = F.coalesce(F.length("text"), F.lit(0))
    short = docs.where(length <= chunk_chars).mapInArrow(whole, schema)
    if docs.where(length > chunk_chars).isEmpty():
        return short
    row = F.struct(*(F.col(f"`{f.name}`") for f in rest)).alias("row")
    long = stored(docs.where(length > chunk_chars).select(F.monotonically_increasing_id().alias("key"), row, "text"), "long-texts")
    ids = _encode_long(long.select("key", "text"), model, chunk_chars)
    return short.unionByName(long.select("key", "row").join(ids, "key").select("row.*", "ids"))


def _encode_long(texts: DataFrame, model: str, size: int) -> DataFrame:
    """``key`` and ``ids`` of long texts, by chunks that are spread over the cluster."""
    fields = "key bigint, part int, text string, low int, high int, first boolean, last boolean"
    matrices = "key bigint, part int, steps array<struct<entry: bigint, exit: bigint, score: double>>"
    chunk_rows, matrix_rows = (to_arrow_schema(StructType.fromDDL(x)) for x in (fields, matrices))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = vocabulary(model).longest
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text")):
                found = chunks(marked(text.as_py()), size, context)
                yield pa.RecordBatch.from_pylist([{"key": key, "part": k, **c._asdict()} for k, c in enumerate(found)], chunk_rows)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            matrix = Chunk(**{f: row[f] for f in Chunk._fields}).matrix(vocabulary(model))
            steps = [{"entry": _packed(e), "exit": _packed(x), "score": s} for e, exits in matrix.items() for x, s in exits.items()]
            yield pa.RecordBatch.from_pylist([{"key": row["key"], "part": row["part"], "steps": steps}], matrix_rows)

    def follow(group: pa.Table) -> pa.Table:
        found: list[Matrix] = []
        for row in group.sort_by("part").to_pylist():
            found.append({})
            for step in row["steps"]:
                found[-1].setdefault(_unpacked(step["entry"]), {})[_unpacked(step["exit"])] = step["score"]
        states = [_packed(s) for s in border_states(found)]
        return pa.table({"key": [group["key"][0].as_py()] * len(found), "part": pa.array(range(len(found)), pa.int32()), "entry": states[:-1], "exit": states[1:]})

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            ids = Chunk(**{f: row[f] for f in Chunk._fields}).trace(vocabulary(model), _unpacked(row["entry"]), _unpacked(row["exit"]))
            yield pa.RecordBatch.from_arrays([pa.array([row["key"]]), pa.array([row["part"]], pa.int32()), _lists([ids])], ["key", "part", "ids"])

    parts = stored(texts.mapInArrow(cut, fields).repartition("key", "part"), "chunks")
    borders = parts.mapInArrow(measure, matrices).groupBy("key").applyInArrow(follow, "key bigint, part int, entry bigint, exit bigint")
    traced = parts.join(borders, ["key", "part"]).mapInArrow(trace, "key bigint, part int, ids array<int>")
    ordered = F.array_sort(F.collect_list(F.struct("part", "ids")))
    return traced.groupBy("key").agg(F.flatten(F.transform(ordered, lambda x: x["ids"])).alias("ids"))


def _packed(state: State) -> int:
    """A state as one number: the place, then the piece, which may be negative or missing."""
    return state[0] << 32 | (0 if state[1] is None else state[1] + (1 << 22))


def _unpacked(number: int) -> State:
    piece = number & 0xFFFFFFFF
    return number >> 32, piece - (1 << 22) if piece else None


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with its ``ids`` replaced by ``text``; no ids, or null, give an empty text.

    This returns the encoded text exactly, but for the character U+2581, which becomes a space.
    """
    encoded = encoded.drop("text")
    rest = [f for f in encoded.schema.fields if f.name != "ids"]
    schema = StructType([*rest, *StructType.fromDDL("text string").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _Written(vocabulary(model))
        for batch in batches:
            counts = pc.fill_null(pc.list_value_length(batch.column("ids")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            part = (np.cumsum(counts) - counts) // WRITTEN
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows] if batch.num_rows else []
            for low, high in zip(cuts, cuts[1:]):
                rows = batch.slice(low, high - low)
                texts = table.texts(rows.column("ids").flatten().to_numpy(zero_copy_only=False), counts[low:high])
                yield pa.RecordBatch.from_arrays([*(rows.column(f.name) for f in rest), texts], schema.names)

    return encoded.mapInArrow(run, schema)


class _Written:
    """The bytes of all pieces, one after another, from which texts are put together."""

    def __init__(self, words: Vocabulary):
        written = {i: p.replace(BLANK, " ").encode() for i, p in words.piece.items()} | {i: bytes([b]) for b, i in words.byte.items()}
        all_pieces = [written.get(i, b"") for i in range(max(written) + 1)]
        self.data = np.frombuffer(b"".join(all_pieces), np.uint8)
        self.size = np.array([len(p) for p in all_pieces])
        self.start = np.cumsum(self.size) - self.size

    def texts(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The texts of neighbouring runs of ``counts`` pieces, without the blank that each begins with."""
        size = self.size[ids]
        ends = np.cumsum(size)
        data = self.data[np.repeat(self.start[ids] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
        borders = np.append(0, ends)[np.append(0, np.cumsum(counts))]
        kept = np.ones(len(data), bool)
        kept[borders[:-1][counts > 0]] = False
        offsets = borders - np.append(0, np.cumsum(counts > 0))
        found = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[kept])])
        try:
            return found.cast(pa.string())
        except pa.ArrowInvalid:  # byte pieces that form no characters, as no encoded text has them
            return pa.array([x.as_py().decode(errors="replace") for x in found], pa.string())
