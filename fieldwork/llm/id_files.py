"""Writing a tokenised corpus as files of coded token ids, and reading it back.

Documents are laid out in ascending order of their ids over files whose rows are segments: some documents,
how many ids each has, and the ids themselves in the binary form of ``id_codec``. A document's place in the
whole sequence of ids follows from the counts, without decoding what lies before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.llm.id_codec import decode, encode
from fieldwork.llm.token_ids import default_tokenizer, encode_texts

#: A segment is closed when it has this many ids.
SEGMENT = 4_000_000
FILES = "part long, segment long, n_ids long, doc_ids binary, n_tokens binary, ids binary"


def write_ids(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 0) -> None:
    """Write the ids of all texts of ``docs`` to the new folder ``path``, ``end_id`` after each text.

    ``docs`` has ``doc_id`` and ``text``; a null or empty text is just its end id. Rows that share an id
    follow each other; those with a null id are left out.
    """
    vocabulary = tokenizer or default_tokenizer()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment = TaskContext.get().partitionId(), 0
        names: list[np.ndarray] = []
        counts: list[np.ndarray] = []
        held: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            ids = np.concatenate(held)
            row = [part, segment, len(ids), np.concatenate(names).astype("<i8").tobytes(),
                   np.concatenate(counts).astype("<u4").tobytes(), encode(ids)]
            return pa.RecordBatch.from_arrays([pa.array([v]) for v in row], [f.split()[0] for f in FILES.split(", ")])

        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            for first, last, ids, bounds in encode_texts(batch["text"], vocabulary, end_id):
                names.append(doc_ids[first:last])
                counts.append(np.diff(bounds))
                held.append(ids)
                if sum(map(len, held)) >= SEGMENT:
                    yield close()
                    names, counts, held = [], [], []
                    segment += 1
        if held:
            yield close()

    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(write, FILES).write.parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``: every document of the files at ``path``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian 32-bit integers. Fails on
    a block that does not match its checksum.
    """
    files = spark.read.parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_start"))
    earlier = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    places = (files.select("part", "segment", "n_ids")
              .withColumn("start", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0))).join(parts, "part")
              .select("part", "segment", (F.col("start") + F.col("part_start")).alias("start")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                doc_ids = np.frombuffer(batch["doc_ids"][i].as_buffer(), "<i8")
                counts = np.frombuffer(batch["n_tokens"][i].as_buffer(), "<u4").astype(np.int64)
                ids = decode(batch["ids"][i].as_py()).astype("<u4")
                ends = np.cumsum(counts)
                for at in range(0, len(doc_ids), 1000):
                    part = slice(at, at + 1000)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids[part]), pa.array(batch["start"][i].as_py() + (ends - counts)[part]),
                         pa.array(counts[part]), pa.array([ids[b - n:b].tobytes() for b, n in
                                                           zip(ends[part], counts[part])], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    # The places of segments are a few numbers for every SEGMENT ids.
    return (files.select("part", "segment", "doc_ids", "n_tokens", "ids").join(F.broadcast(places), ["part", "segment"])
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))
