"""Vectorised word kernel: finds and hashes the words of many documents with array operations.

Words are maximal runs of bytes other than space and the control characters tab to carriage return.
Everything works on the UTF-8 bytes of an Arrow string column, so a task handles a block of documents
in a few array passes instead of a Python loop over words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
LONG_WORD = 256
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes that end a word: space and tab to carriage return.
SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_KEEP = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [(1 << 64) - 1], dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Finalising 64-bit mix: every input bit affects every output bit, and no two inputs collide."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


@dataclass
class Words:
    """Words of a block of documents: ``bounds[i]:bounds[i + 1]`` are the words of document ``i``."""

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def doc_of(self) -> np.ndarray:
        """Document index of every word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``first, last, bytes, offsets`` of runs of documents of about ``limit`` bytes (one longer
    document makes a block of its own). Null texts count as empty."""
    if column.null_count:
        column = column.fill_null("")
    large = pa.types.is_large_string(column.type)
    kind = np.int64 if large else np.int32
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False,
               breaks: np.ndarray = SPACES) -> Words:
    """Spans and 64-bit hashes of all words of the documents at ``offsets`` in ``data``.

    ``lower`` lower-cases A-Z first; ``breaks[b]`` says whether byte ``b`` separates words.
    """
    if lower:
        data = _LOWER[data]
    n = len(data)
    inside = ~breaks[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < n]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    tails = offsets[1:][offsets[1:] > 0] - 1
    last[tails] = inside[tails]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, np.searchsorted(start, offsets), start, end, hash_spans(data, start, end))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of every span."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    size = end - start
    out = mix(size.astype(np.uint64) * _STEP ^ (eight[start] & _KEEP[np.minimum(size, 8)]))
    rest = np.flatnonzero(size > 8)
    at = 8
    while len(rest) and at < LONG_WORD:
        left = np.minimum(size[rest] - at, 8)
        out[rest] = mix(out[rest] * _STEP ^ (eight[start[rest] + at] & _KEEP[left]))
        at += 8
        rest = rest[size[rest] > at]
    for i in rest:
        digest = hashlib.blake2b(data[start[i]:end[i]].tobytes(), digest_size=8).digest()
        out[i] = np.frombuffer(digest, "<u8")[0]
    return out


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes, document bounds ignored."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    done, total = 0, None
    part, width = words, 1
    factor = 0xC2B2AE3D27D4EB4F
    while width <= size:
        if size & width:
            count = len(words) - size + 1
            piece = part[done:done + count]
            total = piece.copy() if total is None else total * np.uint64(pow(factor, width, 1 << 64)) + piece
            done += width
        if 2 * width <= size:
            part = part[:-width] * np.uint64(pow(factor, width, 1 << 64)) + part[width:]
        width *= 2
    return mix(total)


def window_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Indices of the words at which a run of ``size`` words of one document begins."""
    n = int(bounds[-1])
    ok = np.zeros(n + 1, np.int32)
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    np.add.at(ok, bounds[:-1], (counts > 0).astype(np.int32))
    np.add.at(ok, bounds[:-1] + counts, -(counts > 0).astype(np.int32))
    return np.flatnonzero(np.cumsum(ok[:n]))
