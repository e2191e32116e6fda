"""Packing documents or examples into training sequences of fixed length.

Vector bin packing: a sequence has room for a number of tokens, of segments and of loss-bearing tokens.
The next piece is the waiting one whose needs point most in the direction of the room that is left (the
largest dot product of both, each as a share of its limit), so that no limit fills up much earlier than
the others. Every task packs the documents of its own part of the table, a pool of waiting documents at
a time, so nothing is shuffled and memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.token_ids import default_tokenizer, encode_texts

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
          "offset long")
PLACED = "example_id long, tokens long, loss_tokens long, sequence_id long, offset long"
#: Documents that wait for a place before a task starts to pack them, once more have been read.
POOL = 256


@dataclass(frozen=True)
class Limits:
    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048

    def room(self) -> np.ndarray:
        return np.array([self.tokens, self.segments, self.loss_tokens], np.int64)


class Packer:
    """Places items one by one; ``place`` yields ``item, start, length, sequence, offset``."""

    def __init__(self, limits: Limits, cut: bool):
        self.limits, self.cut = limits.room(), cut
        self.room = self.limits.copy()
        self.sequence = 0
        self.needs = np.zeros((0, 3), np.int64)
        self.items: list = []
        self.starts = np.zeros(0, np.int64)

    def add(self, items: list, tokens: np.ndarray, loss_tokens: np.ndarray) -> None:
        needs = np.stack([tokens, np.ones_like(tokens), loss_tokens], axis=1).astype(np.int64)
        self.needs = np.concatenate([self.needs, needs])
        self.starts = np.concatenate([self.starts, np.zeros(len(items), np.int64)])
        self.items += items

    def _close(self) -> None:
        self.sequence += 1
        self.room = self.limits.copy()

    def place(self, keep: int = 0) -> Iterator[tuple[object, int, int, int, int]]:
        """Place waiting items until ``keep`` are left."""
        waiting = np.ones(len(self.items), bool)
        left = len(self.items)
        share = 1.0 / self.limits.astype(float) ** 2
        while left > keep:
            offset = int(self.limits[0] - self.room[0])
            fits = waiting & (self.needs <= self.room).all(axis=1)
            if fits.any():
                i = int(np.argmax(np.where(fits, self.needs @ (self.room * share), -1.0)))
                take = int(self.needs[i, 0])
            else:
                i = int(np.argmax(np.where(waiting, self.needs[:, 0], -1)))
                take = int(min(self.room[0], self.room[2])) if self.cut else 0
                if not take and offset:
                    self._close()
                    continue
                if not take:  # an item over the limits that must stay whole has a sequence to itself
                    take = int(self.needs[i, 0])
            yield self.items[i], int(self.starts[i]), take, self.sequence, offset
            whole = take == self.needs[i, 0]
            used = self.needs[i].copy() if whole else np.array([take, 1, take])
            self.room = np.maximum(self.room - used, 0)
            self.starts[i] += take
            if whole:
                waiting[i] = False
                left -= 1
            else:
                self.needs[i] -= [take, 0, take]
            if self.room.min() == 0:
                self._close()
        self.items = [x for x, w in zip(self.items, waiting) if w]
        self.needs, self.starts = self.needs[waiting], self.starts[waiting]


def _powers_of_two(pieces: list[tuple], sequence: int) -> Iterator[tuple]:
    """Deal the last, part-filled sequence out to sequences whose lengths are powers of two, which need
    no padding."""
    total = sum(p[2] for p in pieces)
    room = 1 << (total.bit_length() - 1) if total else 0
    offset = 0
    for item, start, length, _, _ in pieces:
        while length:
            take = min(length, room)
            yield item, start, take, sequence, offset
            start, length, room, offset, total = start + take, length - take, room - take, offset + take, \
                total - take
            if not room and total:
                sequence, offset = sequence + 1, 0
                room = 1 << (total.bit_length() - 1)


def pack_documents(docs: DataFrame, limits: Limits = Limits(), tokenizer: str | None = None,
                   end_id: int = 1) -> DataFrame:
    """Pieces of all documents, packed: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds the piece's token ids as little-endian 32-bit integers, ``start`` its place in the
    document and ``offset`` its place in the sequence. Every token carries loss. A document is cut where
    a sequence is full, so sequences have no gaps; only what is left at the end of a task is dealt out to
    shorter sequences, whose lengths are powers of two. A null or empty text is just its end token;
    repeated documents are packed each time; other columns are ignored.
    """
    path = tokenizer or default_tokenizer()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(limits, cut=True)
        base = TaskContext.get().partitionId() << 40
        last: list[tuple] = []

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "doc_id": pa.array([x[0] for x, *_ in pieces], pa.int64()),
                "start": pa.array([p[1] for p in pieces], pa.int64()),
                "length": pa.array([p[2] for p in pieces], pa.int64()),
                "ids": pa.array([p[0][1][p[1]:p[1] + p[2]].tobytes() for p in pieces], pa.binary()),
                "doc_tokens": pa.array([len(x[1]) for x, *_ in pieces], pa.int64()),
                "sequence_id": pa.array([base + p[3] for p in pieces], pa.int64()),
                "offset": pa.array([p[4] for p in pieces], pa.int64())})

        def done(pieces: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
            """Hand on full sequences; hold the open one back."""
            nonlocal last
            out: list[tuple] = []
            for piece in pieces:
                if last and last[-1][3] != piece[3]:
                    out += last
                    last = []
                last.append(piece)
                if len(out) >= 2000:
                    yield rows(out)
                    out = []
            if last and last[-1][3] != packer.sequence:
                out += last
                last = []
            if out:
                yield rows(out)

        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for first, end, ids, bounds in encode_texts(batch.column(1), path, end_id):
                ids = ids.astype("<u4")
                packer.add([(doc_ids[first + i], ids[bounds[i]:bounds[i + 1]]) for i in range(end - first)],
                           np.diff(bounds), np.diff(bounds))
                yield from done(packer.place(POOL))
        yield from done(packer.place())
        if last:
            yield rows(list(_powers_of_two(last, last[0][3])))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)


def pack_examples(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Pack instruction examples whole: ``example_id, tokens, loss_tokens, sequence_id, offset``.

    ``examples`` has those first three columns. An example that is over a limit by itself gets a sequence
    of its own; examples with a null or non-positive number of tokens take no part.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(limits, cut=False)
        base = TaskContext.get().partitionId() << 40

        def rows(pieces: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
            placed = [(*item, base + sequence, offset) for item, _, _, sequence, offset in pieces]
            if placed:
                names = [f.split()[0] for f in PLACED.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*placed)], names)

        for batch in batches:
            items = list(zip(*(c.to_pylist() for c in batch.columns)))
            packer.add(items, np.array([i[1] for i in items], np.int64),
                       np.array([i[2] for i in items], np.int64))
            yield from rows(packer.place(POOL))
        yield from rows(packer.place())

    loss = F.least(F.greatest(F.coalesce("loss_tokens", F.lit(0)), F.lit(0)), F.col("tokens"))
    return (examples.where(F.col("tokens") > 0)
            .select(F.col("example_id").cast("long"), F.col("tokens").cast("long"), loss.cast("long")
                    .alias("loss_tokens")).mapInArrow(pack, PLACED))
