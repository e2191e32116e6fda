"""Finding credentials in texts, and confirming encoded ones by their structure.

Three kinds are found by their looks: values assigned to a name such as ``password`` (``assign``), access
key ids (``access``) and long runs of hex digits (``hex``). Long base64 or hex texts are reported as keys
or tokens only when decoding them shows the structure: a key encoding whose nested lengths add up
(``key``), or a signed token whose header names its algorithm (``token``).

Array operations over the bytes of many texts first pick the few that can hold anything; the exact
patterns then run on those texts only.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.words import blocks

KINDS = ("assign", "access", "hex", "key", "token")
FOUND = "array<struct<kind:string,start:int,end:int>>"
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: What an assignment, an access key id, a signed token or an armoured key must contain, in lower case.
MARKS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key", b"akia", b"eyj", b"-----begin")
ARMOURED = re.compile(r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----([A-Za-z0-9+/=\s]+)-----END \1-----")
ENCODED = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
SIGNED = re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{2,}\.[A-Za-z0-9_-]*")
#: Shortest run of base64 characters that is worth decoding.
RUN = 32
_CODED = np.array([chr(c).isalnum() and c < 128 or chr(c) in "+/_-" for c in range(256)])


def _decode(text: str) -> bytes:
    text = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of each element of a DER value; None unless the lengths fill it exactly."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size = int.from_bytes(data[at:at + width])
            at += width
        if at + size > len(data):
            return None
        found.append((tag, data[at:at + size]))
        at += size
    return found


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a private key: DER (PKCS #1, SEC 1, PKCS #8, plain or encrypted) or OpenSSH."""
    magic = b"openssh-key-v1\0"
    if data.startswith(magic):
        at = len(magic)
        for _ in range(3):  # cipher, key derivation and its options, each with its length before it
            if at + 4 > len(data):
                return False
            at += 4 + int.from_bytes(data[at:at + 4])
        return at + 4 <= len(data)
    outer = _elements(data) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return False
    parts = _elements(outer[0][1])
    if not parts or len(parts) < 2:
        return False
    tags = [tag for tag, _ in parts]
    if tags == [0x30, 0x04]:  # encrypted: the algorithm, then the key
        inner = _elements(parts[0][1])
        return bool(inner) and inner[0][0] == 0x06
    if tags[0] != 0x02 or len(parts[0][1]) != 1:  # a one-byte version comes first
        return False
    if tags[1] == 0x30:
        return len(tags) >= 3 and tags[2] == 0x04 and bool(_elements(parts[1][1]))
    return tags[1] == 0x04 or (len(tags) >= 9 and set(tags) == {0x02})


def is_signed_token(text: str) -> bool:
    """Whether a dotted text is a signed token: a JSON header that names an algorithm, a JSON payload."""
    try:
        header, payload = (json.loads(_decode(part)) for part in text.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(payload, dict)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of every finding in ``text``, by start, then by kind in the order of KINDS."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    keys = [m.span() for m in ARMOURED.finditer(text) if is_private_key(_decode(m[2]))]
    for m in ENCODED.finditer(text):
        if any(a < m.end() and m.start() < b for a, b in keys):
            continue
        if is_private_key(_decode(m[0])) or (re.fullmatch("(?:[0-9a-fA-F]{2})+", m[0])
                                             and is_private_key(bytes.fromhex(m[0]))):
            keys.append(m.span())
    found += [("key", *span) for span in keys]
    found += [("token", *m.span()) for m in SIGNED.finditer(text) if is_signed_token(m[0])]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


def _suspects(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Documents that contain one of MARKS or a long run of base64 characters."""
    lower = data.tobytes().lower()
    at = []
    for mark in MARKS:
        i = lower.find(mark)
        while i >= 0:
            document = int(np.searchsorted(offsets, i, "right"))
            at.append(document - 1)
            i = lower.find(mark, int(offsets[document])) if document < len(offsets) else -1
    other = np.flatnonzero(~_CODED[data])
    ends = np.append(other, len(data))
    begins = np.concatenate([[-1], other])
    long = ends - begins > RUN
    for begin, end in zip(begins[long] + 1, ends[long]):
        first = int(np.searchsorted(offsets, begin, "right")) - 1
        last = int(np.searchsorted(offsets, end, "left"))
        at += range(max(first, 0), last)
    return np.unique(np.array(at, np.int64))


def _search(texts: pa.Array) -> dict[int, list[tuple[str, int, int]]]:
    """Findings by row, for the rows that have any."""
    found = {}
    for first, _, data, offsets in blocks(texts):
        for i in _suspects(data, offsets).tolist():
            if hits := find_secrets(texts[first + i].as_py() or ""):
                found[first + i] = hits
    return found


def scan(docs: DataFrame) -> DataFrame:
    """``docs`` with one more column, ``secrets``: the findings of each text, in code points.

    A null or empty text has none. Rows are kept as they are, repeated ones included; an existing column
    named ``secrets`` is replaced.
    """
    kept = docs.drop("secrets")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _search(batch["text"])
            rows = [[dict(zip(("kind", "start", "end"), hit)) for hit in found.get(i, ())]
                    for i in range(len(batch))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, kind)],
                                             [*batch.schema.names, "secrets"])

    return kept.mapInArrow(search, kept.withColumn("secrets", F.lit(None).cast(FOUND)).schema)


def _covered(text: str, hits: list[tuple[str, int, int]], mark: str) -> str:
    out, upto = [], 0
    for _, start, end in hits:
        if start >= upto:
            out += [text[upto:start], mark]
        upto = max(upto, end)
    return "".join(out) + text[upto:]


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by ``mark``; overlapping findings become one.

    ``n_chars``, where there is such a column of integers, is set to the new length of the texts that change.
    """
    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if found := _search(batch["text"]):
                columns = dict(zip(batch.schema.names, batch.columns))
                texts = columns["text"].to_pylist()
                for i, hits in found.items():
                    texts[i] = _covered(texts[i], hits, mark)
                columns["text"] = pa.array(texts, batch["text"].type)
                if "n_chars" in columns and pa.types.is_integer(columns["n_chars"].type):
                    counts = columns["n_chars"].to_pylist()
                    for i in found:
                        counts[i] = len(texts[i])
                    columns["n_chars"] = pa.array(counts, batch["n_chars"].type)
                batch = pa.RecordBatch.from_arrays(list(columns.values()), schema=batch.schema)
            yield batch

    return docs.mapInArrow(cover, docs.schema)
