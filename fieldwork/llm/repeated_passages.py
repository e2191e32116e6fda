"""Removing passages that repeat across a corpus, word by word.

A window is a run of 35 words. Every word that lies in a window whose word sequence also starts somewhere
else is removed. Counting all windows exactly would shuffle the corpus many times over, so a count-min
sketch goes first:

1. Each window is represented by the least of the 18-word runs inside it, by hash. Equal windows have equal
   representatives at different places, so a representative occurs at least as often as its windows.
   Neighbouring windows mostly share one, which leaves about a tenth of the positions to count.
2. Every task counts its representatives in a sketch of several rows; the merged sketches overestimate, and
   never underestimate, how often a representative occurs.
3. Windows estimated to occur once are unique. The others are grouped exactly by their own hash; those that
   turn out to be unique after all are taken back.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.words import Words, blocks, find_words, mix, window_hashes, window_starts
from fieldwork.sources.tables import fresh_dir, materialize

WINDOW = 35
SKETCH_ROWS = 2
#: Log2 of the sketch's width: the least, and the most that a task should hold (128 MB a row). A corpus that
#: needs more has more windows to group exactly, with the same result.
MIN_WIDTH, MAX_WIDTH = 20, 30
_PART = 20
#: Up to this many mistaken windows are sent to every task; more are matched by a shuffled join.
MAX_BROADCAST_WINDOWS = 3_000_000


def _sliding(pick: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of every run of ``size`` values."""
    count, width = len(values) - size + 1, 1
    while 2 * width <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[:count], values[size - width:size - width + count])


def _representatives(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows of a block, and the hash of the run that represents each."""
    starts = window_starts(words.bounds, size) if len(words.hash) else np.zeros(0, np.int64)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    run = (size + 1) // 2
    return starts, _sliding(np.minimum, window_hashes(words.hash, run), size - run + 1)[starts]


def _slots(hashes: np.ndarray, row: int, width: int) -> np.ndarray:
    return (mix(hashes + np.uint64(row * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) >> np.uint64(64 - width)).astype(np.int64)


def _sketch(texts: DataFrame, size: int, width: int) -> list[np.ndarray]:
    """Per row of the sketch one bit for each slot: whether it counted two or more."""
    run = (size + 1) // 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in blocks(batch["text"]):
                words = find_words(data, offsets)
                starts, least = _representatives(words, size)
                if not len(starts):
                    continue
                # A run represents some window if it equals the largest minimum of the windows around it.
                minima = np.zeros(len(words.hash) + size, np.uint64)
                minima[starts + size - run] = least
                runs = window_hashes(words.hash, run)
                chosen = runs[_sliding(np.maximum, minima, size - run + 1)[:len(runs)] == runs]
                parts, slots = [], []
                for row in range(SKETCH_ROWS):
                    slot = np.sort(_slots(chosen, row, width))
                    slot = slot[np.append(np.ones(min(2, len(slot)), bool), slot[2:] != slot[:-2])]  # two will do
                    cuts = np.searchsorted(slot, np.arange((1 << width - _PART) + 1) << _PART)
                    low = (slot & (1 << _PART) - 1).astype("<u4")
                    for part in np.flatnonzero(np.diff(cuts)):
                        parts.append(row << width - _PART | int(part))
                        slots.append(low[cuts[part]:cuts[part + 1]].tobytes())
                yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(slots, pa.binary())],
                                                 ["part", "slots"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def twice() -> pa.RecordBatch:
            seen = np.bincount(np.concatenate(slots), minlength=1 << _PART)
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()),
                                               pa.array([np.packbits(seen > 1).tobytes()], pa.binary())],
                                              ["part", "bits"])

        part, slots = -1, []
        for batch in batches:
            for now, more in zip(batch["part"].to_pylist(), batch["slots"]):
                if now != part and slots:
                    yield twice()
                    slots = []
                part = now
                slots.append(np.frombuffer(more.as_buffer(), "<u4"))
                if len(slots) > 4096:  # keep at most two of each, so a part's memory has a bound
                    slot = np.sort(np.concatenate(slots))
                    slots = [slot[np.append(np.ones(min(2, len(slot)), bool), slot[2:] != slot[:-2])]]
        if slots:
            yield twice()

    bits = [np.zeros(1 << width - 3, np.uint8) for _ in range(SKETCH_ROWS)]
    merged = texts.mapInArrow(count, "part int, slots binary").repartition("part")
    merged = merged.sortWithinPartitions("part").mapInArrow(merge, "part int, bits binary")
    for found in merged.collect():  # as many bytes as the sketch has, whatever the corpus
        row, part = divmod(found["part"], 1 << width - _PART)
        bits[row][part << _PART - 3:part + 1 << _PART - 3] = np.frombuffer(found["bits"], np.uint8)
    return bits


def _repeated(words: Words, bits: list[np.ndarray], size: int, width: int) -> np.ndarray:
    """First words of the windows that the sketch estimates to occur more than once."""
    starts, least = _representatives(words, size)
    for row, known in enumerate(bits):
        slot = _slots(least, row, width)
        more = (known[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 > 0
        starts, least = starts[more], least[more]
    return starts


def _mistaken(texts: DataFrame, bits: Broadcast, size: int, width: int) -> DataFrame:
    """``row, windows``: positions of windows that look repeated in the sketch but occur once."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["row"].to_numpy()
            for first, _, data, offsets in blocks(batch["text"]):
                words = find_words(data, offsets)
                starts = _repeated(words, bits.value, size, width)
                if not len(starts):
                    continue
                doc = np.searchsorted(words.bounds, starts, "right") - 1
                hashes = window_hashes(words.hash, size)[starts].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes), pa.array(ids[first + doc]), pa.array(starts - words.bounds[doc])],
                    ["window", "row", "position"])

    found = texts.mapInArrow(windows, "window long, row long, position long")
    # The least row and position of a window that occurs once are its own.
    once = found.groupBy("window").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("row"),
                                       F.min("position").alias("position")).where("n = 1")
    return once.groupBy("row").agg(F.collect_list("position").alias("windows"))


def remove_repeated(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: every text without its repeated passages.

    Words are maximal runs of characters other than space and tab to carriage return, compared as they are;
    the remaining ones are joined by single spaces. Windows are judged on the given texts, not on what is
    left of them. A null text has no words. Every row is a document of its own, whatever its id: rows of equal
    text repeat each other's windows. Other columns are ignored.
    """
    spark = docs.sparkSession
    # Rows are told apart by a hash of id and text. Those that agree in both have no windows that occur once.
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn(
        "row", F.xxhash64("doc_id", "text"))
    # About one representative for 60 bytes of text, and 16 slots for each.
    size_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    width = min(MAX_WIDTH, max(MIN_WIDTH, (size_bytes // 4).bit_length()))
    bits = spark.sparkContext.broadcast(_sketch(texts.select("text"), size, width))
    mistaken = materialize(_mistaken(texts, bits, size, width), fresh_dir(spark, "repeated-passages-unique"))
    if (mistaken.agg(F.sum(F.size("windows"))).first()[0] or 0) <= MAX_BROADCAST_WINDOWS:
        mistaken = F.broadcast(mistaken)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unique = batch["windows"]
            for first, last, data, offsets in blocks(batch["text"]):
                words = find_words(data, offsets)
                starts = _repeated(words, bits.value, size, width)
                change = np.zeros(len(words.hash) + 1, np.int64)
                change[starts] = 1
                for i in np.flatnonzero(unique.is_valid().to_numpy(False)[first:last]):
                    change[words.bounds[i] + np.array(unique[first + int(i)].as_py(), np.int64)] = 0
                starts = np.flatnonzero(change)
                np.subtract.at(change, starts + size, 1)
                gone = np.cumsum(change[:-1]) > 0
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.bounds])
                raw, texts_ = data.tobytes(), []
                for i in range(last - first):
                    parts = raw[offsets[i]:offsets[i + 1]].split()
                    if removed[i]:
                        parts = compress(parts, ~gone[words.bounds[i]:words.bounds[i + 1]])
                    texts_.append(b" ".join(parts))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][first:last], pa.array(np.diff(words.bounds)), pa.array(removed),
                     pa.array(texts_, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return texts.join(mistaken, "row", "left").mapInArrow(
        clean, "doc_id long, n_words long, n_removed long, text string")
