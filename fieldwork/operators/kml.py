"""KML map documents built from ``lon,lat`` pairs.

A document lists its pairs in ascending UTF-8 order. The pairs are range-partitioned on
(group, pair, line id) so each task sorts and joins only its own slice; a slice is then one string, and a
group's document is the concatenation of its slices in range order. No task sorts a whole group's
list, and the only value of a group's full size is the document itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.kml import point_placemark, points_document, polygon_document


def _slices(pairs: DataFrame, by: Sequence[str], pair_col: str, slices: int | None) -> DataFrame:
    spark = pairs.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A line id after the pair spreads many equal pairs (one busy location) over several slices;
    # equal pairs are the same text, so their order inside the document does not matter.
    tiebreak = ["line_id"] if "line_id" in pairs.columns else []
    ranged = (pairs.select(*by, F.col(pair_col).alias("pair"), *tiebreak)
              .repartitionByRange(n, *by, "pair", *tiebreak))
    sliced = ranged.withColumn("slice", F.spark_partition_id())
    ordered = F.array_sort(F.collect_list("pair"))
    return sliced.groupBy(*by, "slice").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_join(ordered, " ").alias("text"),
        F.array_join(F.transform(ordered, point_placemark), "").alias("placemarks"))


def _assemble(slices: DataFrame, by: Sequence[str]) -> DataFrame:
    parts = F.array_sort(F.collect_list(F.struct("slice", "text", "placemarks")))
    # Grouping by a literal when there are no keys gives no row, not an empty document, for no input.
    keys = [F.col(c) for c in by] or [F.lit(1).alias("_all")]
    grouped = slices.groupBy(*keys).agg(F.sum("n").alias("n_points"), parts.alias("parts"))
    return grouped.select(
        *by, F.col("n_points").cast("long").alias("n_points"),
        F.array_join(F.transform("parts", lambda p: p["text"]), " ").alias("coordinates"),
        F.array_join(F.transform("parts", lambda p: p["placemarks"]), "").alias("placemarks"))


def coordinate_lists(pairs: DataFrame, by: Sequence[str] = (), pair_col: str = "coordinates",
                     slices: int | None = None) -> DataFrame:
    """``*by, n_points, coordinates, placemarks`` per group with at least one pair."""
    return _assemble(_slices(pairs, by, pair_col, slices), by)


def _name(name: str | Column) -> Column:
    return F.lit(name) if isinstance(name, str) else name


def kml_polygon(pairs: DataFrame, name: str | Column, by: Sequence[str] = (),
                pair_col: str = "coordinates", slices: int | None = None,
                close_ring: bool = False) -> DataFrame:
    """``*by, n_points, coordinates, kml``: one polygon document per group, its ring the sorted pairs
    joined by spaces. No row for a group without pairs. ``name`` may be a column of the grouped
    result (for example a category) or a fixed text. The ring is left open by default;
    ``close_ring`` repeats the first pair at its end in the document, as KML asks of a ring."""
    lists = coordinate_lists(pairs, by, pair_col, slices)
    ring = F.col("coordinates")
    if close_ring:
        ring = F.concat(ring, F.lit(" "), F.substring_index(ring, " ", 1))
    return lists.select(*by, "n_points", "coordinates",
                        polygon_document(_name(name), ring).alias("kml"))


def kml_points(pairs: DataFrame, name: str | Column, by: Sequence[str] = (),
                     pair_col: str = "coordinates", slices: int | None = None) -> DataFrame:
    """``*by, n_points, coordinates, kml``: one point document per group, a placemark per pair in
    ascending order. No row for a group without pairs."""
    lists = coordinate_lists(pairs, by, pair_col, slices)
    return lists.select(*by, "n_points", "coordinates",
                        points_document(_name(name), F.col("placemarks")).alias("kml"))
