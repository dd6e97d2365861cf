"""Secrets in text: patterns, and encoded keys that are confirmed by decoding and parsing them."""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from couponflow.llm.text import pieces


class Secret(NamedTuple):
    """A span of code points; the end is exclusive."""

    kind: str
    start: int
    end: int


#: Order of kinds that start at the same place. The first three are patterns, the others confirmed structures.
KINDS = ("assign", "access", "hex", "signed_token", "key_der", "key_ssh")
BASE_KINDS = KINDS[:3]

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ASSIGN_HINTS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
#: Base64 of a DER sequence or of an SSH key begins with M or AAAA or b3Blb; long keys are wrapped in lines,
#: whose breaks JSON writes as a backslash and a letter.
_BASE64 = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\n))(?:M[A-P]|AAAA|b3Blb)[A-Za-z0-9+/]{30,}")
_NEXT_LINE = re.compile(r"(?:\r?\n|(?:\\r)?\\n)([A-Za-z0-9+/]+)")
_PADDING = re.compile("={0,2}")
_SSH_TYPES = (b"ssh-", b"ecdsa-sha2-", b"sk-")
_SSH_PRIVATE = b"openssh-key-v1\0"
_HEX_DER = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{38,}")


def _from_base64(text: str) -> bytes:
    text = re.sub(r"[\r\n=]", "", text).translate(str.maketrans("-_", "+/"))
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def der_sequence(data: bytes, depth: int = 0) -> bool:
    """Whether the bytes are one DER sequence whose nested lengths all fit, and that holds at least
    two members, an integer or another sequence first, as key encodings do."""
    if len(data) < 2 or data[0] != 0x30 or depth > 6:
        return False
    body, rest = _der_body(data)
    if body is None or rest:
        return False
    members = 0
    while body:
        if body[0] not in (0x02, 0x03, 0x04, 0x05, 0x06, 0x30, 0xA0, 0xA1) or members == 0 and body[0] not in (0x02, 0x30):
            return False
        value, after = _der_body(body)
        if value is None or body[0] == 0x30 and value and not _members_fit(value):
            return False
        members, body = members + 1, after
    return members > 1


def _der_body(data: bytes) -> tuple[bytes | None, bytes]:
    """Contents of the first element and what follows it; None where its length does not fit."""
    if len(data) < 2:
        return None, b""
    size, head = data[1], 2
    if size & 0x80:
        count = size & 0x7F
        if not 1 <= count <= 4 or len(data) < 2 + count:
            return None, b""
        size, head = int.from_bytes(data[2 : 2 + count], "big"), 2 + count
    return (data[head : head + size], data[head + size :]) if head + size <= len(data) else (None, b"")


def _members_fit(body: bytes) -> bool:
    while body:
        value, body = _der_body(body)
        if value is None:
            return False
    return True


class _Lines:
    """Base64 that may go on in the lines below, read only as far as asked for."""

    def __init__(self, text: str, start: int, end: int):
        self.text, self.end, self.digits = text, end, text[start:end]
        self.borders = {end - start: end}

    def first(self, size: int) -> bytes:
        """The first bytes, fewer if there are no more lines."""
        wanted, more, count = -(-size * 4 // 3), [], len(self.digits)
        while count < wanted and (line := _NEXT_LINE.match(self.text, self.end)):
            more.append(line[1])
            count, self.end = count + len(line[1]), line.end()
            self.borders[count] = self.end
        if more:
            self.digits += "".join(more)
        digits = self.digits[:wanted]
        return _from_base64(digits[: len(digits) - (len(digits) % 4 == 1)])[:size]

    def border(self, size: int) -> int | None:
        """Where the line ends whose last digit completes so many bytes; None if no line does."""
        end = self.borders.get(-(-size * 4 // 3))
        return end and _PADDING.match(self.text, end).end()

    def field(self, start: int) -> int | None:
        """End of the length-prefixed field at a byte, None if it does not fit."""
        head = self.first(start + 4)
        end = start + 4 + int.from_bytes(head[start:], "big")
        return end if len(head) == start + 4 and len(self.first(end)) == end else None


def encoded_key(text: str, start: int, end: int) -> tuple[str, int] | None:
    """Kind and end of the key whose base64 begins with the given stretch of a line, None if there is none.

    The key says how long it is, so words in the lines below are not taken for a part of it.
    """
    lines = _Lines(text, start, end)
    head = lines.first(24)
    if head[0] == 0x30:
        count = head[1] & 0x7F if head[1] & 0x80 else 0
        size = 2 + count + (int.from_bytes(head[2 : 2 + count], "big") if count else head[1])
        found = count <= 4 and der_sequence(lines.first(size)) and lines.border(size)
        return ("key_der", found) if found else None
    found = _ssh_private_end(lines) if head.startswith(_SSH_PRIVATE) else _ssh_public_end(lines)
    return ("key_ssh", found) if found else None


def _ssh_private_end(lines: _Lines) -> int:
    """End of an OpenSSH private key; if it is damaged, of all lines that may belong to it."""
    at: int | None = len(_SSH_PRIVATE)
    for k in range(5):
        # the number of keys stands between three fields on the cipher and those of the keys
        at = lines.field(at + 4 * (k == 3))
        if at is None:
            break
    found = at and lines.border(at)
    if not found:
        lines.first(len(lines.text))
        found = _PADDING.match(lines.text, lines.end).end()
    return found


def _ssh_public_end(lines: _Lines) -> int | None:
    """End of length-prefixed fields that start with a key type and fill whole lines."""
    at = lines.field(0)
    if at is None or not lines.first(at)[4:].startswith(_SSH_TYPES):
        return None
    found = None
    while (at := lines.field(at)) is not None:
        found = lines.border(at) or found
        if lines.first(at + 16)[at + 4 :].startswith(_SSH_TYPES):
            break
    return found


def signed_token(text: str) -> bool:
    """Whether the first part of ``header.payload.signature`` is a JSON object that names an algorithm."""
    try:
        header = json.loads(_from_base64(text.partition(".")[0]))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str | None) -> list[Secret]:
    """All secrets of the whole text, by start and then kind. A null or empty text has none.

    Spans of different kinds may overlap: an assigned hex value is both.
    """
    text = text or ""
    found = []
    lower = text.lower()
    if any(hint in lower for hint in _ASSIGN_HINTS):
        found += [Secret("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [Secret("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [Secret("hex", *m.span()) for m in _HEX.finditer(text)]
    found += [Secret("signed_token", *m.span()) for m in _TOKEN.finditer(text) if signed_token(m[0])]
    done = 0
    for m in _BASE64.finditer(text):
        if m.start() >= done and (key := encoded_key(text, *m.span())):
            kind, done = key
            found.append(Secret(kind, m.start(), done))
    found += [Secret("key_der", *m.span()) for m in _HEX_DER.finditer(text) if len(m[0]) % 2 == 0 and der_sequence(bytes.fromhex(m[0]))]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def joined(secrets: list[Secret]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in secrets)


def masked(text: str | None, secrets: list[Secret]) -> str | None:
    """The text with each covered stretch replaced by a placeholder that names its first kind."""
    if not secrets:
        return text
    out, done = [], 0
    for secret in secrets:
        if secret.start >= done:
            out += [text[done : secret.start], f"[{secret.kind}]"]
        done = max(done, secret.end)
    return "".join([*out, text[done:]])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, the number of finds of each pattern, a digest of the pattern spans,
    and ``spans``, all finds as ``kind:start:end``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = [find_secrets(t.as_py()) for t in batch.column("text")]
            base = [[s for s in x if s.kind in BASE_KINDS] for x in found]
            counts = [pa.array([sum(s.kind == kind for s in x) for x in base], pa.int64()) for kind in BASE_KINDS]
            digest = pa.array([hashlib.sha256(joined(x).encode()).hexdigest() for x in base])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, digest, pa.array([joined(x) for x in found])], names)

    schema = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    names = StructType.fromDDL(schema).names
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a placeholder; all rows and columns stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = [t.as_py() for t in batch.column("text")]
            clean = pa.array([masked(t, find_secrets(t)) for t in texts], batch.column("text").type)
            yield batch.set_column(batch.schema.get_field_index("text"), batch.schema.field("text"), clean)

    return docs.mapInArrow(run, docs.schema)
