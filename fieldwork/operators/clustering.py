"""Clustering of planar points: k-means hotspots and chains of nearby points.

k-means runs Lloyd's iterations as Spark jobs: the k centres are literals of each round's plan (k is a
small parameter), every point finds its nearest centre inside generated code, and one aggregation per
round returns k sums. Only those k rows reach the driver.

Proximity chains are the connected components of the graph linking points within ``link`` feet. Points
are bucketed into square cells small enough that all points of a cell are linked to each other, so a
cell is one node and no pairs are formed inside it. Cells whose points may be linked are found by an
equi-join on neighbouring cell keys over distinct positions, and components are found by iterated
minimum-label propagation with label jumping, each round a join and an aggregation, with the labels
written to the shared work folder between rounds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.operators.areas import join_small
from fieldwork.sources.tables import fresh_dir, materialize


def _nearest(centres: list[tuple[float, float]], x: Column, y: Column) -> Column:
    """Index of the nearest centre by planar distance; ties go to the lower index."""
    options = [F.struct(F.sqrt((x - F.lit(cx)) * (x - F.lit(cx)) + (y - F.lit(cy)) * (y - F.lit(cy)))
                        .alias("d"), F.lit(i).alias("i"))
               for i, (cx, cy) in enumerate(centres)]
    return F.array_min(F.array(*options))["i"]


def initial_centres(points: DataFrame, k: int) -> list[tuple[float, float]]:
    """The first ``k`` distinct positions in ascending line id order (a top-k of at most k rows)."""
    firsts = points.groupBy("x", "y").agg(F.min("line_id").alias("first"))
    return [(r["x"], r["y"]) for r in firsts.orderBy("first").limit(k).collect()]


def kmeans(points: DataFrame, k: int = 8, max_rounds: int = 100) -> DataFrame:
    """``cluster, center_x, center_y, n`` by Lloyd's algorithm from the first ``k`` distinct positions.

    A round assigns every point to its nearest centre and moves each centre to the mean of its points
    (a centre without points stays). Iteration stops when no assignment changes, or after
    ``max_rounds`` rounds. ``points`` has ``line_id, x, y``.
    """
    spark = points.sparkSession
    pts = materialize(points.select("line_id", "x", "y"), fresh_dir(spark, "kmeans-points"))
    centres = initial_centres(pts, k)
    if not centres:
        return spark.createDataFrame([], "cluster int, center_x double, center_y double, n long")
    previous: list[tuple[float, float]] | None = None
    counts: dict[int, int] = {}
    for _ in range(max_rounds):
        assign = _nearest(centres, F.col("x"), F.col("y"))
        aggs = [F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy")]
        if previous is not None:
            aggs.append(F.count_if(assign != _nearest(previous, F.col("x"), F.col("y"))).alias("moved"))
        else:
            aggs.append(F.lit(1).alias("moved"))
        rows = pts.groupBy(assign.alias("c")).agg(*aggs).collect()
        counts = {r["c"]: r["n"] for r in rows}
        moved = sum(r["moved"] for r in rows)
        if previous is not None and moved == 0:
            break
        by_cluster = {r["c"]: r for r in rows}
        moved_centres = []
        for i, centre in enumerate(centres):
            r = by_cluster.get(i)
            moved_centres.append((r["sx"] / r["n"], r["sy"] / r["n"]) if r else centre)
        previous, centres = centres, moved_centres
    result = [(i, float(cx), float(cy), int(counts.get(i, 0))) for i, (cx, cy) in enumerate(centres)]
    return spark.createDataFrame(result, "cluster int, center_x double, center_y double, n long")


def _cells(points: DataFrame, side: float) -> DataFrame:
    return points.select("line_id", "x", "y",
                         F.floor(F.col("x") / side).alias("cx"), F.floor(F.col("y") / side).alias("cy"))


def _neighbour_offsets(reach: int) -> list[tuple[int, int]]:
    """Offsets to the cells after a cell in (cx, cy) order within ``reach`` cells in each direction."""
    return [(dx, dy) for dx in range(-reach, reach + 1) for dy in range(-reach, reach + 1)
            if (dx, dy) > (0, 0)]


def _cell_links(cells: DataFrame, link: float, side: float) -> DataFrame:
    """``a, b`` node pairs (cell ids) with at least one pair of points within ``link``."""
    reach = int(math.floor(link / side)) + 1
    positions = materialize(cells.select("node", "cx", "cy", "x", "y").distinct(),
                            fresh_dir(cells.sparkSession, "proximity-positions"))
    offsets = F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                                  for dx, dy in _neighbour_offsets(reach)]))
    probes = (positions.select("node", "cx", "cy", "x", "y", offsets.alias("o"))
              .select(F.col("node").alias("a"), (F.col("cx") + F.col("o.dx")).alias("cx"),
                      (F.col("cy") + F.col("o.dy")).alias("cy"),
                      F.col("x").alias("ax"), F.col("y").alias("ay")))
    joined = probes.join(positions.withColumnRenamed("node", "b"), ["cx", "cy"])
    dx = F.col("ax") - F.col("x")
    dy = F.col("ay") - F.col("y")
    return joined.where(F.sqrt(dx * dx + dy * dy) <= link).select("a", "b").distinct()


def connected_labels(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, label``: the smallest node id of each connected component.

    Each round lowers the label of every node to the least label next to it, lowers the label of the
    node that was its label so far in the same way, and then takes its label's label. Whole subtrees move
    at once, so the number of rounds grows with the logarithm of a chain's length. Rounds go on until no
    label changes. Labels are written out every round, so a lost executor recomputes one round, not the
    whole history.
    """
    spark = nodes.sparkSession
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = materialize(both.where("a != b").distinct(), fresh_dir(spark, "components-edges"))
    labels = nodes.select("node", F.col("node").alias("label")).distinct()
    if both.isEmpty():
        return labels
    labels = materialize(labels, fresh_dir(spark, "components-labels"))
    changed = True
    while changed:
        ends = (both.join(labels.select(F.col("node").alias("a"), F.col("label").alias("old")), "a")
                .join(labels.withColumnRenamed("node", "b"), "b").where("label < old"))
        lower = ends.select(F.explode(F.array("a", "old")).alias("node"), "label")
        jumped = (labels.alias("l").join(labels.alias("m"), F.col("l.label") == F.col("m.node"))
                  .where("m.label < l.label").select("l.node", "m.label"))
        offers = lower.unionByName(jumped).groupBy("node").agg(F.min("label").alias("offer"))
        labels = materialize(labels.join(offers, "node", "left").select(
            "node", F.least("label", "offer").alias("label"),
            F.coalesce(F.col("offer") < F.col("label"), F.lit(False)).alias("changed")),
            fresh_dir(spark, "components-labels"))
        changed = not labels.where("changed").isEmpty()
        labels = labels.drop("changed")
    return labels


def proximity_clusters(points: DataFrame, link: float = 25.0,
                       max_broadcast_cells: int = 1_000_000) -> DataFrame:
    """``line_id, cluster_id, cluster_size``: chains of points within ``link`` of each other.

    ``cluster_id`` is the smallest line id of the chain. Points at the same position (for example the
    same record under two line ids) are at distance 0 and always linked. All graph work runs on
    per-cell and per-position aggregates, so a location holding a large share of the points adds one
    partial row per task, not a hot join key; points meet the per-cell result in one final join,
    broadcast when a count shows the cells are few.
    """
    spark = points.sparkSession
    # Cell side below link / sqrt(2): any two points of one cell are closer than ``link``.
    side = link / math.sqrt(2.0) * 0.999
    cells = _cells(points.select("line_id", "x", "y"), side)
    per_cell = materialize(cells.groupBy("cx", "cy").agg(F.min("line_id").alias("node"),
                                                         F.count(F.lit(1)).alias("n")),
                           fresh_dir(spark, "proximity-cells"))
    positions = cells.select("cx", "cy", "x", "y").distinct().join(per_cell.select("cx", "cy", "node"),
                                                                  ["cx", "cy"])
    labels = connected_labels(_cell_links(positions, link, side), per_cell.select("node"))
    cell_labels = per_cell.join(labels, "node")
    sizes = cell_labels.groupBy("label").agg(F.sum("n").alias("cluster_size"))
    cell_info = (cell_labels.join(sizes, "label")
                 .select("cx", "cy", F.col("label").alias("cluster_id"),
                         F.col("cluster_size").cast("long").alias("cluster_size")))
    cell_info = materialize(cell_info, fresh_dir(spark, "proximity-cell-labels"))
    return join_small(cells, cell_info, ["cx", "cy"], max_broadcast_cells).select(
        "line_id", "cluster_id", "cluster_size")
