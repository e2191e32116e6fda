"""Whitening of embedding vectors: centred, turned to their main directions and scaled to unit variance.

Vectors are rounded to integers and equal ones are grouped, so a vector that occurs a million times is multiplied
once. Sums are exact. Each task multiplies its centred block of distinct vectors, weighted, into one matrix; Spark
adds the matrices, and only their sum, as large as the dimensions squared, reaches the driver for its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.sources.tables import fresh_dir, materialize

#: A vector that more than one row in this many holds is joined by broadcast; there are fewer such vectors.
HOT_SHARE = 1000


@dataclass
class Moments:
    """Total weight, weighted sums and covariance (divisor: total weight) of vectors of one length."""

    n: int
    sums: list
    covariance: np.ndarray


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, dims, x``: every vector times ``scale``, rounded down. Null vectors and those with null or
    non-finite entries are left out."""
    v = F.col("embedding").cast("array<double>")
    usable = vectors.select("vec_id", v.alias("v")).where(
        F.col("v").isNotNull() & ~F.exists("v", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))))
    return usable.select("vec_id", F.size("v").alias("dims"), F.transform("v", lambda c: F.floor(c * scale)).alias("x"))


def _blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """``dims, rows, matrix`` for the rows of each batch whose vectors have the same length."""
    for batch in batches:
        dims = batch["dims"].to_numpy()
        for d in np.unique(dims):
            rows = batch.filter(pa.array(dims == d))
            yield int(d), rows, rows[column].flatten().to_numpy().reshape(len(rows), -1)


def moments(vectors: DataFrame, column: str) -> dict[int, Moments]:
    """Moments of the arrays in ``column`` for each value of ``dims``, every row counting ``weight`` times.

    Sums of integers are exact. Rows with equal ``dims`` must have arrays of equal length.
    """
    exact = "decimal(38,0)" if "bigint" in vectors.schema[column].dataType.simpleString() else "double"
    sums: dict[int, list] = {}
    total: dict[int, int] = {}
    for row in (vectors.select("dims", "weight", F.posexplode(column).alias("i", "value")).groupBy("dims", "i")
                .agg(F.sum(F.col("weight").cast(exact) * F.col("value").cast(exact)).alias("s"),
                     F.sum("weight").alias("n")).orderBy("dims", "i").collect()):
        sums.setdefault(row["dims"], []).append(int(row["s"]) if exact != "double" else row["s"])
        total[row["dims"]] = row["n"]
    mean = {d: np.array([v / total[d] for v in s]) for d, s in sums.items()}

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products: dict[int, np.ndarray] = {}
        for d, rows, x in _blocks(batches, column):
            if x.shape[1]:
                centred = x - mean[d]
                products[d] = products.get(d, 0) + (centred * rows["weight"].to_numpy()[:, None]).T @ centred
        for d, product in products.items():
            i, j = np.triu_indices(len(product))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(i), d), pa.int32()), pa.array(i, pa.int32()),
                                              pa.array(j, pa.int32()), pa.array(product[i, j])],
                                             ["dims", "i", "j", "value"])

    covariance = {d: np.zeros((len(s), len(s))) for d, s in sums.items()}
    for d, i, j, value in (vectors.select("dims", "weight", column)
                           .mapInArrow(multiply, "dims int, i int, j int, value double")
                           .groupBy("dims", "i", "j").agg(F.sum("value")).collect()):
        covariance[d][i, j] = covariance[d][j, i] = value / total[d]
    return {d: Moments(total[d], sums[d], covariance[d]) for d in sums}


def principal_directions(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns. Directions without
    variance are left out. The largest entry of each eigenvector is positive."""
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:count], vectors[:, ::-1][:, :count]
    real = values > len(covariance) * np.finfo(float).eps * max(values[0], 0)
    values, vectors = values[real], vectors[:, real]
    return values, vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])])


def _dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact sums of products of integers along the rows."""
    if max(int(a.max()), -int(a.min())) * max(int(b.max()), -int(b.min())) * a.shape[1] >= 1 << 62:
        a = a.astype(object)
    return (a * b).sum(axis=1)


def _join_by_vector(rows: DataFrame, distinct: DataFrame, total: int) -> DataFrame:
    """Give every row what was worked out for its vector; rows of very common vectors are not shuffled."""
    common = F.col("count") * HOT_SHARE > total
    hot, rest = F.broadcast(distinct.where(common).drop("count")), distinct.where(~common).drop("count")
    return rows.join(hot, ["dims", "x"]).unionByName(
        rows.join(hot.select("dims", "x"), ["dims", "x"], "left_anti").join(rest, ["dims", "x"]))


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256, by_count: bool = False) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for every usable row of ``vectors``
    (``vec_id``, ``embedding``) and each of the first ``components`` main directions.

    The fit takes every distinct integer vector once, or as often as it occurs with ``by_count``; ``n`` is the
    total. ``deviation`` is the exact squared distance from the mean times ``n`` squared (null beyond 38 digits),
    ``explained`` the direction's share of the variance, ``identity_error`` how far the covariance of the whitened
    vectors is from the identity. Vectors of different lengths are fitted apart. Directions without variance have
    no rows, so a single distinct vector has none. Repeated and null ids keep their rows.
    """
    spark = vectors.sparkSession
    rows = integer_vectors(vectors, scale).where("dims > 0")
    distinct = materialize(rows.groupBy("dims", "x").agg(F.count("*").alias("count")),
                           fresh_dir(spark, "whitening-vectors"))
    distinct = distinct.withColumn("weight", F.col("count") if by_count else F.lit(1).cast("long"))
    fit = moments(distinct, "x")
    directions = {d: principal_directions(m.covariance, components) for d, m in fit.items()}
    totals = {d: (m.n, m.sums, sum(s * s for s in m.sums)) for d, m in fit.items()}

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for d, block, x in _blocks(batches, "x"):
            n, sums, squares = totals[d]
            values, axes = directions[d]
            scores = (x - np.array([s / n for s in sums])) @ axes / np.sqrt(values)
            small = max(map(abs, sums)) < 1 << 62
            across = _dot(x, np.array(sums, np.int64 if small else object)[None, :])
            away = [str(n * n * int(a) - 2 * n * int(b) + squares) for a, b in zip(_dot(x, x), across)]
            bounds = np.arange(len(x) + 1, dtype=np.int32) * len(values)
            yield pa.RecordBatch.from_arrays(
                [*(block[c] for c in ("dims", "x", "count", "weight")), pa.array(away, pa.string()),
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(scores.ravel()))],
                ["dims", "x", "count", "weight", "deviation", "whitened"])

    whitened = materialize(distinct.mapInArrow(
        project, "dims int, x array<long>, count long, weight long, deviation string, whitened array<double>"),
        fresh_dir(spark, "whitening-whitened"))
    facts = [(d, i + 1, m.n, float(directions[d][0][i] / np.trace(fit[d].covariance)),
              float(np.abs(m.covariance - np.eye(len(m.covariance))).max()))
             for d, m in moments(whitened, "whitened").items() for i in range(len(m.covariance))]
    facts = spark.createDataFrame(facts, "dims int, component int, n long, explained double, identity_error double")
    total = distinct.agg(F.sum("count")).first()[0] or 0
    scored = _join_by_vector(rows, whitened.drop("weight"), total).select(
        "vec_id", "dims", F.col("deviation").try_cast("decimal(38,0)").alias("deviation"),
        F.posexplode("whitened").alias("place", "whitened")).withColumn("component", F.col("place") + 1)
    return scored.join(F.broadcast(facts), ["dims", "component"]).select(
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
