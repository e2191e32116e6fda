"""Toxicity scores from a sparse logistic regression over hashed word n-grams.

The model is fitted by FTRL-proximal: every weight has a learning rate of its own, which falls as its
feature is seen, and an L1 penalty keeps the weights of features that carry nothing at exactly zero.
What is left is a short list of weights that every task can hold. Features are single words, pairs of
neighbours and pairs with one word between them, lower-cased, without ASCII punctuation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.llm.words import SPACES, Words, blocks, find_words

#: Features are hashed to 2 ** BITS weights.
BITS = 20
_BREAKS = SPACES | np.array([32 < c < 127 and not chr(c).isalnum() for c in range(256)])


@dataclass(frozen=True)
class Settings:
    """``max_examples`` and ``max_bytes`` bound the labelled documents that the model is fitted on, and their features."""

    max_examples: int = 12_000
    max_bytes: int = 256 << 20
    passes: int = 4
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.0


@dataclass(frozen=True)
class Model:
    features: np.ndarray
    weights: np.ndarray
    bias: float


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Document index and hashed feature of every word, pair and skipping pair of a block."""
    doc, h = words.doc_of(), words.hash
    docs, features = [doc], [h]
    for gap, salt in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
        same = doc[gap:] == doc[:-gap]
        docs.append(doc[gap:][same])
        features.append(((h[:-gap] * np.uint64(salt)) ^ (h[gap:] + np.uint64(gap)))[same])
    mixed = np.concatenate(features) * np.uint64(0xD6E8FEB86659FD93)
    return np.concatenate(docs), (mixed >> np.uint64(64 - BITS)).astype(np.int64)


def _fit(examples: list[np.ndarray], labels: np.ndarray, settings: Settings) -> Model:
    size = 1 << BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)  # the last one is the bias, which is not penalised
    positive = float(labels.sum())
    start = math.log((positive + 0.5) / (len(labels) - positive + 1.5))

    def weights(at: np.ndarray) -> np.ndarray:
        short = z[at] - np.sign(z[at]) * settings.l1
        return np.where(np.abs(z[at]) <= settings.l1, 0.0,
                        -short / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2))

    def bias() -> float:
        return start - z[size] / ((settings.beta + math.sqrt(n[size])) / settings.alpha)

    for _ in range(settings.passes):
        for at, label in zip(examples, labels):
            w = weights(at)
            b = bias()
            error = 1 / (1 + math.exp(-max(-30.0, min(30.0, b + w.sum())))) - label
            root = np.sqrt(n[at])
            n[at] += error * error
            z[at] += error - (np.sqrt(n[at]) - root) / settings.alpha * w
            root = math.sqrt(n[size])
            n[size] += error * error
            z[size] += error - (math.sqrt(n[size]) - root) / settings.alpha * (b - start)
    kept = np.flatnonzero(np.abs(z[:size]) > settings.l1)
    return Model(kept, weights(kept), bias())


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", settings: Settings = Settings()) -> Model:
    """Fit on at most ``max_examples`` documents, those with the smallest hashes of their ids, as far as their features
    take ``max_bytes``.

    ``labels`` has ``doc_id`` and a 0/1 column ``label``; rows with a null label are left out. Only the
    features of the sampled documents travel, and only the non-zero weights come back. Without labels the model scores
    every text below one half.
    """
    sample = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.max_examples))
    texts = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .select(F.xxhash64("doc_id").alias("place"), "_label", "text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in blocks(batch["text"]):
                doc, feature = _features(find_words(data, offsets, lower=True, breaks=_BREAKS))
                keys = np.unique((doc << BITS) | feature)
                cuts = np.searchsorted(keys, np.arange(last - first + 1) << BITS)
                keys = (keys & (1 << BITS) - 1).astype("<i4")
                yield pa.RecordBatch.from_arrays(
                    [batch["place"][first:last], batch["_label"][first:last],
                     pa.array([keys[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                    ["place", "label", "features"])

    def fit(table: pa.Table) -> pa.Table:
        order = pc.sort_indices(table, [(c, "ascending") for c in ("place", "features", "label")])
        examples = [np.frombuffer(table["features"][i].as_buffer(), "<i4") for i in order.to_pylist()]
        model = _fit(examples, table["label"].take(order).to_numpy(), settings)
        return pa.table({"features": [model.features.astype("<i8").tobytes()],
                         "weights": [model.weights.astype("<f8").tobytes()], "bias": [model.bias]})

    # Spark sorts the examples, on disk if need be; the fitting task holds max_bytes of them.
    size = F.sum(F.octet_length("features")).over(Window.orderBy("place", "features", "label"))
    examples = texts.mapInArrow(extract, "place long, label int, features binary").withColumn("size", size)
    fitted = (examples.where(F.col("size") <= settings.max_bytes).drop("size").groupBy()
              .applyInArrow(fit, "features binary, weights binary, bias double").first())
    if fitted is None:
        return Model(np.zeros(0, np.int64), np.zeros(0), math.log(0.5 / 1.5))
    return Model(np.frombuffer(fitted["features"], "<i8"), np.frombuffer(fitted["weights"], "<f8"),
                 fitted["bias"])


def score(docs: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """``docs`` with the probability in ``column`` (replaced if there) that each text is toxic.

    A feature counts once per text. A null or empty text has the score of the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop(column)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        weight = np.zeros(1 << BITS)
        weight[fitted.features] = fitted.weights
        used = weight != 0
        for batch in batches:
            total = np.full(len(batch), fitted.bias)
            for first, last, data, offsets in blocks(batch["text"]):
                doc, feature = _features(find_words(data, offsets, lower=True, breaks=_BREAKS))
                hit = used[feature]
                keys = np.unique((doc[hit] << BITS) | feature[hit])
                total[first:last] += np.bincount(keys >> BITS, weight[keys & ((1 << BITS) - 1)], last - first)
            scores = 1 / (1 + np.exp(-np.clip(total, -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)],
                                             [*batch.schema.names, column])

    return kept.mapInArrow(predict, kept.withColumn(column, F.lit(0.0)).schema)


def reject_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, all columns unchanged."""
    free = "toxicity" + "_" * max(map(len, docs.columns))
    return score(docs, train(docs, labels), free).where(F.col(free) < threshold).drop(free)
