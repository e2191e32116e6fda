"""Encoding texts with a SentencePiece model, keeping the source bytes that every piece stands for.

A text is first normalised: at every position the longest prefix that the model's character map knows is replaced,
and for each byte written the position of its source is recorded. The normalised text is then cut before runs of
word marks, where no piece can lie across, and each distinct part is split into pieces once. The lengths of the
pieces give their ends in the normalised text, and the recorded positions turn these into spans of the source.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
#: Distinct parts of texts that a worker remembers before it starts afresh.
MAX_CACHED = 300_000
#: Characters that a worker encodes at a time; a longer text is encoded alone.
BLOCK_CHARS = 1 << 20
#: Settings that leave a text as it is, in the model file's own encoding; the last value of a field counts.
_NO_NORMALISATION = bytes([3 << 3 | 2, 8, 2 << 3 | 2, 0, 3 << 3, 0, 4 << 3, 0, 5 << 3, 0])


def default_model() -> str:
    """The model file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of the fields of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or varint()
            yield key >> 3, message[at:at + size]
            at += size


class Normaliser:
    """Rewrites texts as a model's normalisation settings say, and tells where each written byte came from."""

    def __init__(self, model: bytes):
        settings = dict(_fields(dict(_fields(model)).get(3, b"")))
        trainer = dict(_fields(dict(_fields(model)).get(2, b"")))
        charsmap = settings.get(2, b"")
        self.dummy_prefix = bool(settings.get(3, 1))
        self.trim = bool(settings.get(4, 1))
        self.space = MARK.encode() if settings.get(5, 1) else b" "
        if trainer.get(24, 0):
            raise ValueError("models that mark the ends of words instead of their beginnings are not supported")
        size = struct.unpack("<I", charsmap[:4])[0] if charsmap else 0
        self.trie = np.frombuffer(charsmap[4:4 + size], "<u4").tolist()
        self.replacements = charsmap[4 + size:]

    def longest_prefix(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """End and replacement of the longest key of the character map that ``data`` has at ``at``.

        The map is a double-array trie. A unit holds a label in its low byte, whether a value follows in bit 8,
        and the offset of its children above that; a value is where the replacement begins.
        """
        def children(unit: int) -> int:
            return (unit >> 10) << ((unit & 512) >> 6)

        found, node = None, children(self.trie[0])
        for end in range(at, len(data)):
            node ^= data[end]
            unit = self.trie[node]
            if unit & 0x800000FF != data[end]:
                break
            node ^= children(unit)
            if unit & 256:
                begin = self.trie[node] & 0x7FFFFFFF
                found = end + 1, self.replacements[begin:self.replacements.index(0, begin)]
        return found

    def _steps(self, data: bytes) -> Iterator[tuple[int, int, bytes]]:
        """``begin, end, written`` for each part of ``data`` that is replaced at once."""
        at = 0
        while at < len(data):
            size = 1 + sum(data[at] >= lead for lead in (0xC0, 0xE0, 0xF0))
            end, written = self.longest_prefix(data, at) or (at + size, data[at:at + size])
            yield at, end, written
            at = end

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the source byte it belongs to."""
        data = text.encode()
        if not self.trie and not self.trim:
            return self._with_marks(text, data)
        out, source, after_space = bytearray(), [], self.trim
        end = 0
        for begin, end, written in self._steps(data):
            if after_space:
                written = written.lstrip(b" ")
            if written:
                if not out and self.dummy_prefix:
                    out += self.space
                    source += [begin] * len(self.space)
                written_out = written.replace(b" ", self.space)
                out += written_out
                source += [begin] * len(written_out)
                after_space = self.trim and written.endswith(b" ")
        while self.trim and out.endswith(self.space):
            del out[-len(self.space):]
            end = source[len(out)]
        return out.decode(), np.array([*source[:len(out)], end if out else 0], np.int64)

    def _with_marks(self, text: str, data: bytes) -> tuple[str, np.ndarray]:
        """The same for models that replace nothing but spaces, without a step for each character."""
        if not text:
            return "", np.zeros(1, np.int64)
        bytes_ = np.frombuffer(data, np.uint8)
        begins = np.maximum.accumulate(np.where(bytes_ & 0xC0 != 0x80, np.arange(len(data)), 0))
        source = np.repeat(begins, np.where(bytes_ == 32, len(self.space), 1))
        prefix = self.space.decode() if self.dummy_prefix else ""
        return prefix + text.replace(" ", self.space.decode()), \
            np.concatenate([np.zeros(len(prefix.encode()), np.int64), source, [len(data)]])


class PieceEncoder:
    """Pieces of whole texts, remembering those of every distinct part met so far."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        with open(path, "rb") as file:
            model = file.read()
        self.normalise = Normaliser(model)
        self.processor = SentencePieceProcessor(model_proto=model)
        self.splitter = SentencePieceProcessor(model_proto=model + _NO_NORMALISATION)
        ids = range(len(self.processor))
        if not any(self.processor.is_byte(i) for i in ids):
            raise ValueError("the model needs a piece for every byte, so that none of a text is unknown")
        pieces = [self.processor.id_to_piece(i) for i in ids]
        self.sizes = np.array([1 if self.processor.is_byte(i) else len(p.encode()) for i, p in zip(ids, pieces)])
        # Where some piece has a mark after another character, texts can't be cut at marks.
        cut = not any(MARK in p.lstrip(MARK) for p in pieces)
        self.parts = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+" if cut else "(?s:.+)")
        self._clear()

    def _clear(self) -> None:
        self.known: dict[str, int] = {}
        self.first = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _learn(self, parts: list[str]) -> None:
        got = self.splitter.encode(parts, num_threads=1)
        self.known.update(zip(parts, range(len(self.known), len(self.known) + len(parts))))
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum([len(g) for g in got])])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(got), np.int32)])

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``ids, starts, ends`` of each text: piece ``k`` stands for the bytes ``starts[k]:ends[k]``."""
        normalised = [self.normalise(text) for text in texts]
        parts = [self.parts.findall(text) for text, _ in normalised]
        if len(self.known) > MAX_CACHED:
            self._clear()
        places = [np.fromiter(map(self.known.get, found, repeat(-1)), np.int64, len(found)) for found in parts]
        missing = [np.flatnonzero(at < 0) for at in places]
        new = [[found[i] for i in gaps.tolist()] for found, gaps in zip(parts, missing)]
        if any(new):
            self._learn(list(dict.fromkeys(chain.from_iterable(new))))
        for at, gaps, found in zip(places, missing, new):
            at[gaps] = [self.known[part] for part in found]
        for at, (_, source) in zip(places, normalised):
            counts = self.first[at + 1] - self.first[at]
            before = np.cumsum(counts) - counts
            ids = self.ids[np.repeat(self.first[at] - before, counts) + np.arange(counts.sum())]
            edges = source[np.concatenate([[0], np.cumsum(self.sizes[ids])])]
            yield ids, edges[:-1], edges[1:]


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a model file, kept between tasks."""
    return PieceEncoder(path)


def _blocks(texts: list[str]) -> Iterator[list[str]]:
    block, size = [], 0
    for text in texts:
        if block and size + len(text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    bounds = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(arrays).astype(np.int32)))


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id, ids, starts, ends``: the pieces of every whole ``text`` and the bytes of its UTF-8 form that each
    stands for.

    Ids are those of the sentencepiece library without begin and end ids. All bytes of a character that no piece
    covers have pieces of their own; the last of them spans the character and the others are empty. So does the
    mark put before a text span nothing when it is a piece alone. Null and empty texts have no pieces. Rows keep
    their ids, null and repeated ones too. ``model`` is a path that every worker can read.
    """
    path = model or default_model()
    kind = docs.schema["doc_id"].dataType

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in _blocks([text or "" for text in batch.column(1).to_pylist()]):
                ids, starts, ends = zip(*encoder(path).encode(block))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(block)), _lists(ids),
                                                  _lists(starts), _lists(ends)], ["doc_id", "ids", "starts", "ends"])
                done += len(block)

    numbers = T.ArrayType(T.IntegerType())
    schema = T.StructType([T.StructField("doc_id", kind), *(T.StructField(c, numbers) for c in ("ids", "starts", "ends"))])
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id, ids, text``: the text that the ids of every row spell. Null and empty lists give empty texts."""
    path = model or default_model()
    schema = T.StructType([encoded.schema["doc_id"], encoded.schema["ids"], T.StructField("text", T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 100):
                rows = batch.slice(at, 100)
                ids = [ids.values.to_numpy(zero_copy_only=False).tolist() if ids.is_valid else [] for ids in rows.column(1)]
                texts = encoder(path).processor.decode(ids, num_threads=1)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, schema)
