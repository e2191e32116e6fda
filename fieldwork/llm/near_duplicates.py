"""Near-duplicate documents by an LSH forest over MinHash signatures.

Two texts are linked when their sets of five-word shingles are at least 75 % alike (Jaccard). A forest
keeps several orders of all documents, each sorted by a signature of its own; texts that are alike share a
long common prefix in some of them.

1. Documents with equal shingle sets are one class; from here on only its smallest id is used.
2. In every order, documents that share the first ``min_depth`` values form a region. Where a region is
   crowded the prefix is lengthened until the part is small enough; its members are compared on their full
   shingle sets and linked.
3. What is left are pairs of one region that step 2 has not put into the same component. Every member
   outside a region's largest component is compared with the whole region. Crowded regions are dealt out
   to a grid of cells, so no task has to hold one.

No pair of a region is left out, and a task passes on at most one link per document it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.words import blocks, find_words, mix, window_hashes, window_starts
from fieldwork.operators.areas import join_small
from fieldwork.operators.clustering import connected_labels
from fieldwork.sources.tables import fresh_dir, materialize

SHINGLE_WORDS = 5
ORDERS, DEPTH, MIN_DEPTH = 16, 6, 3
#: Orders that step 2 looks at; step 3 looks at all.
FIRST_ORDERS = 2
#: Most documents of a region that are compared in one task at a time.
CELL = 1000
#: Up to this many ids are sent to every task; more are matched by a shuffled join.
MAX_BROADCAST_IDS = 2_000_000
#: Components of up to this many links are found in one task; more take rounds of joins.
MAX_LINKS_PER_TASK = 2_000_000
_LEVELS = DEPTH - MIN_DEPTH + 1
_SEEDS = mix(np.arange(1, 2 * ORDERS * DEPTH + 1, dtype=np.uint64)).astype(np.uint32)


def _shingles(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``first, last, shingles, bounds``: distinct shingle hashes of runs of documents, sorted in each."""
    for first, last, data, offsets in blocks(texts):
        words = find_words(data, offsets, lower=True)
        at = window_starts(words.bounds, SHINGLE_WORDS)
        doc = np.searchsorted(words.bounds, at, "right") - 1
        hashes = window_hashes(words.hash, SHINGLE_WORDS)[at] if len(at) else np.zeros(0, np.uint64)
        counts = np.diff(words.bounds)
        for i in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):  # short texts are one shingle
            whole = words.hash[words.bounds[i]:words.bounds[i + 1]]
            doc = np.append(doc, i)
            hashes = np.append(hashes, window_hashes(whole, len(whole)) ^ np.uint64(len(whole)))
        order = np.lexsort((hashes, doc))
        doc, hashes = doc[order], hashes[order]
        fresh = np.ones(len(doc), bool)
        fresh[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
        yield first, last, hashes[fresh], np.searchsorted(doc[fresh], np.arange(last - first + 1))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, a 128-bit key of the set, and the first values of every order as prefix keys."""
    for batch in batches:
        for first, last, hashes, bounds in _shingles(batch["text"]):
            some = np.flatnonzero(bounds[1:] > bounds[:-1])
            starts = bounds[:-1][some]
            keys = np.zeros((2, last - first), np.uint64)
            prefixes = np.zeros((last - first, ORDERS, _LEVELS), np.int64)
            if len(some):
                keys[0, some] = np.add.reduceat(hashes, starts)
                keys[1, some] = np.add.reduceat(mix(hashes), starts)
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                for order in range(ORDERS):
                    prefix = np.full(len(some), order, np.uint64)
                    for depth in range(DEPTH):
                        k = 2 * (order * DEPTH + depth)
                        least = np.minimum.reduceat(short * (_SEEDS[k] | np.uint32(1)) + _SEEDS[k + 1], starts)
                        prefix = mix((prefix << np.uint64(1)) + least * np.uint64(0x9E3779B97F4A7C15))
                        if depth >= MIN_DEPTH - 1:
                            prefixes[some, order, depth - MIN_DEPTH + 1] = prefix.view(np.int64)
            flat = pa.array(prefixes.ravel())
            width = prefixes.shape[1] * prefixes.shape[2]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][first:last], pa.array(np.diff(bounds)), *map(pa.array, keys.view(np.int64)),
                 pa.ListArray.from_arrays(np.arange(last - first + 1, dtype=np.int32) * width, flat)],
                ["doc_id", "n_shingles", "key1", "key2", "prefixes"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, hashes, bounds in _shingles(batch["text"]):
            sets = [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"][first:last], pa.array(sets, pa.binary())],
                                             ["doc_id", "shingles"])


def _links_of_cell(labels: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links from components to the least one they are joined with by pairs that are alike enough."""
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    own = np.zeros(codes.max() + 1, np.int32)
    names, counts = np.unique(labels, return_counts=True)
    before = labels.copy()
    # Members of the largest component are met by all others, so they need no turn of their own.
    for i in np.flatnonzero(labels != names[np.argmax(counts)]):
        other = np.flatnonzero(labels != labels[i])
        if not len(other):
            continue
        mine = codes[starts[i]:starts[i] + sizes[i]]
        own[mine] = 1
        shared = np.add.reduceat(own[codes], starts)[other]
        own[mine] = 0
        alike = other[100 * shared >= percent * (sizes[i] + sizes[other] - shared)]
        merged = np.isin(labels, np.append(labels[alike], labels[i]))
        labels[merged] = labels[merged].min()
    moved = before != labels
    return list({(int(a), int(b)) for a, b in zip(before[moved], labels[moved])})


def _compare(cells: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b``: links between the components of documents that meet in a cell.

    ``cells`` has ``cell, doc_id, label``. Each task goes through its cells one after the other.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, labels, members = None, [], []

        def found() -> Iterator[pa.RecordBatch]:
            if len(set(labels)) > 1:
                if links := _links_of_cell(np.array(labels), members, percent):
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], ["a", "b"])

        for batch in batches:
            for now, label, shingles in zip(batch["cell"].to_pylist(), batch["label"].to_pylist(),
                                            batch["shingles"]):
                if now != cell:
                    yield from found()
                    cell, labels, members = now, [], []
                labels.append(label)
                members.append(np.frombuffer(shingles.as_buffer(), np.uint64))
        yield from found()

    return (cells.join(sets, "doc_id").select("cell", "label", "shingles")
            .repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a long, b long"))


def _shared(members: DataFrame, key: str) -> DataFrame:
    """How many documents each key has, for keys with at least two."""
    return members.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")


def _narrowed(signatures: DataFrame) -> DataFrame:
    """``cell, doc_id``: regions of the first orders, each document under its shortest prefix that at most
    CELL documents share. Where even the longest is crowded, parts of it are compared here, and the rest
    in the next step."""
    prefixes = signatures.select("doc_id", F.posexplode(F.slice("prefixes", 1, FIRST_ORDERS * _LEVELS))).select(
        "doc_id", F.floor(F.col("pos") / _LEVELS).alias("order"), (F.col("pos") % _LEVELS).alias("level"),
        F.col("col").alias("prefix"))
    sized = prefixes.join(_shared(prefixes, "prefix"), "prefix")
    best = (sized.where((F.col("n") <= CELL) | (F.col("level") == _LEVELS - 1)).groupBy("doc_id", "order")
            .agg(F.min(F.struct("level", "prefix", "n")).alias("best")))
    part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("best.n") / CELL).cast("long"))
    return best.select(F.xxhash64("best.prefix", part).alias("cell"), "doc_id")


def _grid(members: DataFrame) -> DataFrame:
    """``cell, doc_id, label``: cells in which every document outside its region's largest component
    meets the whole region."""
    per_label = members.groupBy("region", "label").agg(F.count(F.lit(1)).alias("n"))
    regions = (per_label.groupBy("region").agg(F.sum("n").alias("total"), F.max(F.struct("n", "label")).alias("top"))
               .where(F.col("total") > F.col("top.n")))
    regions = materialize(regions, fresh_dir(members.sparkSession, "near-duplicates-mixed"))
    known = join_small(members, regions, "region", MAX_BROADCAST_IDS).withColumn("outside", F.col("label") != F.col("top.label"))
    rows = F.ceil(F.col("total") / CELL).cast("long")
    columns = F.ceil((F.col("total") - F.col("top.n")) / CELL).cast("long")
    row, column = F.pmod(F.xxhash64("doc_id"), rows), F.pmod(F.xxhash64("doc_id"), columns)
    zero = F.lit(0).cast("long")
    along = F.transform(F.sequence(zero, columns - 1), lambda c: F.struct(row.alias("r"), c.alias("c")))
    across = F.when(F.col("outside"), F.transform(F.sequence(zero, rows - 1),
                                                  lambda r: F.struct(r.alias("r"), column.alias("c"))))
    spots = F.array_distinct(F.concat(along, F.coalesce(across, F.array().cast(
        "array<struct<r:bigint,c:bigint>>"))))
    return (known.select("region", "doc_id", "label", F.explode(spots).alias("at"))
            .select(F.xxhash64("region", "at.r", "at.c").alias("cell"), "doc_id", "label"))


def _components(links: DataFrame, most: int = MAX_LINKS_PER_TASK) -> DataFrame:
    """``node, label``: the least node of its component, for every node that has a link."""
    if links.count() > most:
        return connected_labels(links, links.select(F.explode(F.array("a", "b")).alias("node")))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}

        def root(node: int) -> int:
            while parent.setdefault(node, node) != node:
                parent[node] = node = parent[parent[node]]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                a, b = root(a), root(b)
                parent[max(a, b)] = min(a, b)
        nodes = list(parent)
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(map(root, nodes), pa.int64())],
                                         ["node", "label"])

    return materialize(links.repartition(1).mapInArrow(join, "node long, label long"),
                       fresh_dir(links.sparkSession, "near-duplicates-labels"))


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``: one row per document of ``docs``.

    ``component_id`` is the smallest id reachable over links, ``kept`` whether it is the document's own.
    Words are lower-cased (A-Z). A text of fewer than five words is one shingle; a null text or one without
    words has none and is linked with nothing. Rows with a null id are left out; rows that share an id are
    each judged by their own text; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    features = materialize(texts.mapInArrow(
        _signatures, "doc_id long, n_shingles long, key1 long, key2 long, prefixes array<bigint>"),
        fresh_dir(spark, "near-duplicates-signatures"))
    named = features.where("n_shingles > 0")
    classes = materialize(named.groupBy("key1", "key2").agg(F.min("doc_id").alias("class_id")),
                          fresh_dir(spark, "near-duplicates-classes"))
    first = named.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")

    regions = first.select("doc_id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(ORDERS - 1)), lambda i: F.get("prefixes", i * _LEVELS)))).select(
        "doc_id", F.col("col").alias("region"))
    members = materialize(regions.join(_shared(regions, "region").select("region"), "region"),
                          fresh_dir(spark, "near-duplicates-regions"))
    ids = materialize(members.select("doc_id").distinct(), fresh_dir(spark, "near-duplicates-ids"))
    sets = materialize(join_small(texts, ids, ["doc_id"], MAX_BROADCAST_IDS)
                       .mapInArrow(_sets, "doc_id long, shingles binary"), fresh_dir(spark, "near-duplicates-sets"))

    cells = _narrowed(first.join(ids, "doc_id", "left_semi")).withColumn("label", F.col("doc_id"))
    links = materialize(_compare(cells, sets, percent), fresh_dir(spark, "near-duplicates-links"))
    labelled = members.join(_components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "region", "doc_id", F.coalesce("label", "doc_id").alias("label"))
    more = materialize(_compare(_grid(labelled), sets, percent), fresh_dir(spark, "near-duplicates-links"))
    labels = _components(links.unionByName(more))

    component = classes.join(labels.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "key1", "key2", F.coalesce("label", "class_id").alias("component_id"))
    return (features.select("doc_id", "n_shingles", "key1", "key2").join(component, ["key1", "key2"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    Rows that share an id stay or go together: they stay if one of them is kept. Rows with a null id stay.
    """
    judged = near_duplicates(docs, percent).groupBy("doc_id").agg(F.max("kept").alias("kept"))
    gone = materialize(judged.where("not kept").select("doc_id"), fresh_dir(docs.sparkSession, "near-duplicates-gone"))
    if gone.count() <= MAX_BROADCAST_IDS:
        gone = F.broadcast(gone)
    return docs.join(gone, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
