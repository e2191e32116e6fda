"""A compact binary form for token ids: an adaptive range coder over mixed context predictions.

Ids are cut into blocks that are coded independently, each from a fresh model, with a checksum of its own,
so a reader can start anywhere and damage stays in one block. Two contexts predict the next id: what last
followed the previous two ids (order 2) and what last followed the previous one (order 1). An adaptive
distribution says how far each is to be trusted, separately for when they agree, and how large the id is if
both are wrong (order 0). The range coder then spends as many bits as the outcome was unlikely.

Blocks are coded side by side: every step handles the next id of all blocks with array operations. Tables
therefore have one column for each block.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"IDS3"
BLOCK = 2048
#: Blocks are shortened, down to SHORTEST ids, until there are this many to code side by side.
WIDE, SHORTEST = 512, 128
#: Outcomes: either context is right, or the id has at most 8 binary digits, 9, 10 and so on to 16, or more.
ORDER_2, ORDER_1, SMALL, LARGE = 0, 1, 2, 11
OUTCOMES = LARGE + 1
#: Plain digits that follow an outcome: all but the first, which is known to be 1. A large id has 32 more.
_DIGITS = np.array([0, 0, 8, *range(8, 16), 0])
_PRECISION, _RATE = 14, 5
_SLOTS = 1 << 10
#: The coder's range has up to 62 binary digits; below 31 of them, the top 32 of its lower end are written.
_WORD, _KEPT = 32, 30
#: What a cumulative distribution moves towards: every outcome keeps some share, the latest has the rest.
_SHARE = 34
_FLOOR = (_SHARE * np.arange(OUTCOMES + 1)).astype(np.int16)[:, None]
_REST = np.int16((1 << _PRECISION) - _SHARE * OUTCOMES)
_BORDER = np.arange(OUTCOMES + 1, dtype=np.int16)[:, None]


class _Model:
    """Predictions for the next id of every block."""

    def __init__(self, blocks: int):
        self.column = np.arange(blocks)
        start = ((np.arange(OUTCOMES + 1) << _PRECISION) // OUTCOMES).astype(np.int16)
        self.apart = np.repeat(start[:, None], blocks, axis=1)
        self.agreed = self.apart.copy()
        self.after_one = np.zeros(blocks * _SLOTS, np.int64)
        self.after_two = np.zeros(blocks * _SLOTS, np.int64)
        self.base = self.column * _SLOTS
        self.last = self.before = np.zeros(blocks, np.int64)

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """Predicted ids of order 2 and order 1; ``share`` becomes the distribution for whether they agree."""
        one = self.last * 40503
        self.two = self.base + (one + self.before * 60493 >> 4 & _SLOTS - 1)
        self.one = self.base + (one >> 4 & _SLOTS - 1)
        two, one = self.after_two[self.two], self.after_one[self.one]
        self.agree = -(two == one).astype(np.int16)  # all digits are set where they agree
        self.share = self.apart ^ (self.apart ^ self.agreed) & self.agree
        return two, one

    def span(self, outcome: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each block's outcome starts in its distribution, and its size there."""
        at = outcome * len(self.column) + self.column
        flat = self.share.ravel()
        start = flat[at].astype(np.int64)
        return start, flat[at + len(self.column)] - start

    def learn(self, ids: np.ndarray, outcome: np.ndarray) -> None:
        change = outcome.astype(np.int16) - _BORDER
        change >>= 15  # all digits are set in the borders above the outcome
        change &= _REST
        change += _FLOOR
        change -= self.share
        change >>= _RATE
        self.apart += change & ~self.agree
        self.agreed += change & self.agree
        self.after_one[self.one] = self.after_two[self.two] = ids
        self.before, self.last = self.last, ids


def _outcomes(ids: np.ndarray) -> np.ndarray:
    """The outcome that tells each id's size."""
    digits = np.frexp(ids.astype(np.float64))[1]
    return np.clip(digits - 8 + SMALL, SMALL, LARGE).astype(np.int64)


def _encode_blocks(ids: np.ndarray) -> list[bytes]:
    blocks, steps = ids.shape
    model = _Model(blocks)
    low, width = np.zeros(blocks, np.int64), np.full(blocks, 1 << _WORD + _KEPT)
    sizes = np.ascontiguousarray(_outcomes(ids).T)
    room = steps + 2 * int((sizes == LARGE).any(axis=1).sum()) + 2
    out, at = np.zeros(blocks * room, np.int64), np.arange(blocks) * room

    def put(plain: np.ndarray, digits: np.ndarray) -> None:
        """Narrow every range to some plain digits, then write the word of those that became narrow."""
        nonlocal low, width, at
        width = width >> digits
        low = low + plain * width
        out[at] = word = low >> _KEPT
        narrow = width >> _KEPT == 0
        at = at + narrow
        shift = narrow * _WORD
        low = low - (word * narrow << _KEPT) << shift
        width = width << shift

    for now, size in zip(np.ascontiguousarray(ids.T).astype(np.int64), sizes):
        two, one = model.predict()
        outcome = np.where(now == two, ORDER_2, np.where(now == one, ORDER_1, size))
        start, share = model.span(outcome)
        unit = width >> _PRECISION
        low, width = low + start * unit, share * unit
        digits = _DIGITS[outcome]
        put(now & (1 << digits) - 1, digits)
        large = outcome == LARGE
        if large.any():
            put((now >> 16) * large, 16 * large)
            put((now & 0xFFFF) * large, 16 * large)
        model.learn(now, outcome)
    out[at] = low >> _KEPT
    out[at + 1] = (low & (1 << _KEPT) - 1) << _WORD - _KEPT
    while len(over := np.flatnonzero(out >> _WORD)):  # carry into the word before
        out[over] &= (1 << _WORD) - 1
        out[over - 1] += 1
    used = at + 2 - np.arange(blocks) * room
    return [words[:n].astype("<u4").tobytes() for words, n in zip(out.reshape(blocks, room), used)]


def _decode_blocks(payloads: list[bytes], steps: int) -> np.ndarray:
    blocks = len(payloads)
    model = _Model(blocks)
    room = max(map(len, payloads)) // 4 + 4
    words = np.zeros((blocks, room), np.int64)
    for row, payload in zip(words, payloads):
        row[:len(payload) // 4] = np.frombuffer(payload, "<u4")
    behind = _WORD - _KEPT
    above = words[:, 0] << _KEPT | words[:, 1] >> behind  # how far the code lies above the range's lower end
    words = ((words[:, 1:-1] & (1 << behind) - 1) << _KEPT | words[:, 2:] >> behind).ravel()
    at, last = np.arange(blocks) * (room - 2), np.arange(1, blocks + 1) * (room - 2) - 1
    width = np.full(blocks, 1 << _WORD + _KEPT)
    ids = np.zeros((steps, blocks), np.uint32)

    def take(digits: np.ndarray) -> np.ndarray:
        """Read some plain digits, then the next word where the range became narrow."""
        nonlocal above, width, at
        width = width >> digits
        plain = above // width
        above = above - plain * width
        narrow = width >> _KEPT == 0
        shift = narrow * _WORD
        above = above << shift | words[at] * narrow
        width = width << shift
        at = np.minimum(at + narrow, last)
        return plain

    for step in range(steps):
        two, one = model.predict()
        unit = width >> _PRECISION
        value = np.minimum(above // unit, (1 << _PRECISION) - 1).astype(np.int16)
        outcome = np.add.reduce(model.share[1:] <= value, axis=0, dtype=np.int8).astype(np.int64)
        start, share = model.span(outcome)
        above, width = above - start * unit, share * unit
        digits = _DIGITS[outcome]
        plain = take(digits) + ((outcome > SMALL) << digits)
        now = np.where(outcome == ORDER_2, two, np.where(outcome == ORDER_1, one, plain))
        large = outcome == LARGE
        if large.any():
            high = take(16 * large)
            now = np.where(large, high << 16 | take(16 * large), now)
        ids[step] = now
        model.learn(now, outcome)
    return np.ascontiguousarray(ids.T)


def encode(ids: np.ndarray) -> bytes:
    """Binary form of any number of ids below 2 ** 32."""
    length = min(BLOCK, max(SHORTEST, -(-len(ids) // WIDE)))
    blocks = -(-len(ids) // length)
    table = np.zeros((blocks, length), np.uint32)
    table.ravel()[:len(ids)] = ids
    payloads = _encode_blocks(table) if blocks else []
    heads = np.array([(zlib.crc32(row.astype("<u4").tobytes()), len(p)) for row, p in zip(table, payloads)], "<u4")
    return MAGIC + struct.pack("<QI", len(ids), length) + heads.tobytes() + b"".join(payloads)


def decode(data: bytes) -> np.ndarray:
    """The ids of ``encode``; raises ``ValueError`` if a block does not match its checksum."""
    if data[:4] != MAGIC:
        raise ValueError("not a block of coded ids")
    count, length = struct.unpack_from("<QI", data, 4)
    blocks = -(-count // length)
    heads = np.frombuffer(data, "<u4", 2 * blocks, 16).reshape(-1, 2)
    ends = 16 + 8 * blocks + np.cumsum(heads[:, 1], dtype=np.int64)
    if not blocks:
        return np.zeros(0, np.uint32)
    table = _decode_blocks([data[end - size:end] for end, size in zip(ends.tolist(), heads[:, 1].tolist())], length)
    for i, row in enumerate(table):
        if zlib.crc32(row.astype("<u4").tobytes()) != heads[i, 0]:
            raise ValueError(f"block {i} does not match its checksum")
    return table.ravel()[:count]
