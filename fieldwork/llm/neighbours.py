"""Nearest neighbours by cosine, found by multiplying blocks of vectors.

Vectors are dealt into tiles. A tile holds each vector's direction rounded to 8-bit integers, with the
size of the rounding error. For every pair of a query tile and a candidate tile one integer matrix product
gives all cosines up to a known error; candidates whose highest possible cosine is below what is sure to be
among the nearest drop out, and the rest are computed again in double precision from the original vectors.
The best of each pair of tiles meet in one heap per query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE = "tile long, dims int, ids binary, codes binary, scale binary, error binary, vectors binary"
NEIGHBOURS = "query_id long, rank int, vec_id long, score double"
#: Up to this many dimensions a float32 product of 8-bit integers is exact.
EXACT_DIMS = 1024


def _tiles(vectors: DataFrame, rows_per_tile: int) -> tuple[DataFrame, int]:
    """Usable vectors, dealt by a hash of their ids into tiles of one dimensionality, and how many
    tiles each dimensionality has."""
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v")) \
        .where(F.col("vec_id").isNotNull() & F.col("v").isNotNull()
               & ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
               & F.exists("v", lambda x: x != 0))
    tiles = max(1, -(-usable.count() // rows_per_tile))

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        if pdf["vec_id"].duplicated().any():
            pdf = pdf.assign(key=pdf["v"].map(tuple)).sort_values(["vec_id", "key"]).drop_duplicates("vec_id")
        pdf = pdf.sort_values("vec_id")
        v = np.array(pdf["v"].tolist())
        unit = v / np.abs(v).max(axis=1, keepdims=True)
        unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
        scale = np.abs(unit).max(axis=1, keepdims=True) / 127
        codes = np.rint(unit / scale)
        error = np.sqrt(((unit - codes * scale) ** 2).sum(axis=1))
        return pd.DataFrame({"tile": [pdf["tile"].iloc[0]], "dims": [v.shape[1]],
                             "ids": [pdf["vec_id"].to_numpy("<i8").tobytes()],
                             "codes": [codes.astype("i1").tobytes()], "scale": [scale.astype("<f8").tobytes()],
                             "error": [error.astype("<f8").tobytes()], "vectors": [v.astype("<f8").tobytes()]})

    return (usable.withColumn("dims", F.size("v"))
            .withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.lit(tiles)))
            .groupBy("dims", "tile").applyInPandas(pack, TILE)), tiles


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of all rows of two 8-bit matrices."""
    total = np.zeros((len(a), len(b)))
    for i in range(0, a.shape[1], EXACT_DIMS):
        total += a[:, i:i + EXACT_DIMS].astype(np.float32) @ b[:, i:i + EXACT_DIMS].astype(np.float32).T
    return total


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``b`` with the same row of ``a``. Equal rows give equal results."""
    a, b = a / np.abs(a).max(axis=1, keepdims=True), b / np.abs(b).max(axis=1, keepdims=True)
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def _unpack(row: dict, prefix: str) -> dict[str, np.ndarray]:
    kinds = (("ids", "<i8"), ("codes", "i1"), ("scale", "<f8"), ("error", "<f8"), ("vectors", "<f8"))
    out = {name: np.frombuffer(row[prefix + name], kind) for name, kind in kinds}
    for name in ("codes", "vectors"):
        out[name] = out[name].reshape(-1, row["dims"])
    return out


def _best_of_pair(row: dict, k: int, rows: int = 128) -> Iterator[list[np.ndarray]]:
    """``query ids, vector ids, scores`` of all that can be among the ``k`` nearest within two tiles,
    some query rows at a time."""
    queries, c = _unpack(row, "q_"), _unpack(row, "")
    for first in range(0, len(queries["ids"]), rows):
        q = {name: values[first:first + rows] for name, values in queries.items()}
        about = _product(q["codes"], c["codes"]) * q["scale"][:, None] * c["scale"]
        # |u.v - u'.v'| <= |u - u'| |v| + |u'| |v - v'|, with |v| = 1 and |u'| <= 1 + |u - u'|.
        slack = q["error"][:, None] + (1 + q["error"][:, None]) * c["error"] + 1e-9
        own = q["ids"][:, None] == c["ids"]
        sure = np.where(own, -np.inf, about - slack)
        floor = np.partition(sure, -k, axis=1)[:, -k] if sure.shape[1] > k else np.full(len(sure), -np.inf)
        i, j = np.nonzero((about + slack >= floor[:, None]) & ~own)
        scores = np.concatenate([np.zeros(0)] + [cosine(q["vectors"][i[at:at + 50_000]],
                                                        c["vectors"][j[at:at + 50_000]])
                                                 for at in range(0, len(i), 50_000)])
        order = np.lexsort((c["ids"][j], -scores, i))
        i, j, scores = i[order], j[order], scores[order]
        top = np.arange(len(i)) - np.searchsorted(i, i) < k
        yield [q["ids"][i[top]], c["ids"][j[top]], scores[top]]


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, rows_per_tile: int = 4096) -> DataFrame:
    """``query_id, rank, vec_id, score``: for every row that ``is_query`` picks, the ``k`` other rows of
    largest cosine, nearest first, ties to the smaller id.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of numbers. Null and all-zero vectors and those
    with null or non-finite components take no part; vectors are compared with those of the same number of
    dimensions; rows that share an id count once, with the smallest of their vectors, and are not each other's
    neighbours. Nothing is approximate in the result.
    """
    candidates, tiles = _tiles(vectors, rows_per_tile)
    queries, _ = _tiles(vectors.where(is_query), rows_per_tile)
    # Every query tile meets every candidate tile: one copy of it goes to each. The planner does not count the copies
    # and would gather them all on the driver to broadcast them, hence the merge.
    dealt = queries.select("dims", *(F.col(c).alias(f"q_{c}") for c in queries.columns[2:]),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tiles - 1).cast("long"))).alias("tile"))
    pairs = candidates.join(dealt.hint("merge"), ["dims", "tile"])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                for best in _best_of_pair({c: batch[c][i].as_py() for c in batch.schema.names}, k):
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in best],
                                                     ["query_id", "vec_id", "score"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for query, vector, score in zip(*(c.to_pylist() for c in batch.columns)):
                heap = heaps.setdefault(query, [])
                (heapq.heappushpop if len(heap) == k else heapq.heappush)(heap, (score, -vector))
        rows = [(query, rank, -vector, score) for query, heap in heaps.items()
                for rank, (score, vector) in enumerate(sorted(heap, reverse=True), 1)]
        if rows:
            q, rank, v, s = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(q, pa.int64()), pa.array(rank, pa.int32()),
                                              pa.array(v, pa.int64()), pa.array(s, pa.float64())],
                                             ["query_id", "rank", "vec_id", "score"])

    found = pairs.mapInArrow(multiply, "query_id long, vec_id long, score double")
    return found.repartition("query_id").mapInArrow(merge, NEIGHBOURS)
