"""Incidents matched to stored map areas: each area is a centre, a radius in metres and categories.

The match is turned into an equi-join: areas are exploded to one row per (area, lower-cased
category), so records join on the category key and only then test the distance. The area table is
broadcast only when a count shows it is small; otherwise the join shuffles both sides and adaptive
execution splits a hot category's partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.geo import planar_distance, radius_feet
from fieldwork.functions.text import lower_per_character
from fieldwork.operators.incidents import category_key
from fieldwork.sources.incidents import one_per_line_id
from fieldwork.sources.tables import fresh_dir, materialize

# Largest number of (area, category) rows that is broadcast to every task.
MAX_BROADCAST_AREA_KEYS = 100_000


def area_keys(areas: DataFrame) -> DataFrame:
    """``area_id, area_name, center_x, center_y, radius_m, category_key``, one row per distinct
    lower-cased category of an area (a repeated entry counts once)."""
    exploded = areas.select("area_id", "area_name", "center_x", "center_y", "radius_m",
                            F.explode(F.array_distinct(F.transform("categories", lower_per_character)))
                            .alias("category_key"))
    return exploded


def join_small(big: DataFrame, small: DataFrame, on: str | list[str], max_rows: int) -> DataFrame:
    """Inner equi-join that broadcasts ``small`` only after counting it below ``max_rows``.

    Beyond the limit both sides are shuffled and sort-merge joined; adaptive execution splits the
    partitions of a hot key into several tasks.
    """
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on=on, how="inner")
    return big.join(small.hint("merge"), on=on, how="inner")


def incidents_in_areas(records: DataFrame, areas: DataFrame,
                       max_broadcast_keys: int = MAX_BROADCAST_AREA_KEYS) -> DataFrame:
    """Each (area, record) pair where the record's category is one of the area's and it lies within
    the area's radius. Copies of a record are removed last, when only matches are left. Columns: the area's columns and
    ``line_id, category, lat, lon, distance_ft``."""
    usable = records.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    keyed = usable.select("line_id", "x", "y", "category", "lat", "lon").withColumn("category_key", category_key())
    joined = join_small(keyed, area_keys(areas), "category_key", max_broadcast_keys)
    distance = planar_distance("x", "y", F.col("center_x"), F.col("center_y"))
    near = joined.withColumn("distance_ft", distance).where(F.col("distance_ft") <= radius_feet(F.col("radius_m")))
    return one_per_line_id(near.drop("category_key"))


def area_counts(records: DataFrame, areas: DataFrame) -> DataFrame:
    """``area_id, n``: records counted for each area; areas without any are absent."""
    return incidents_in_areas(records, areas).groupBy("area_id").agg(F.count(F.lit(1)).alias("n"))


#: Coordinates beyond this many feet are no places on a map.
FARTHEST = 1e12


def nearest_areas(records: DataFrame, areas: DataFrame, first_reach: float = 1000.0) -> DataFrame:
    """``line_id, area_id, distance_ft``: the area nearest to each record with numeric ``x`` and ``y``.

    Distance is measured to an area's circle and is 0 inside it; of equals the one with the nearer centre comes
    first, then the smaller ``area_id``. Categories play no part. Without areas there are no rows.

    Records look for areas within a reach that grows fourfold each round. A grid with cells as large as the reach
    brings records and areas together, an area lying in the few cells that its circle and the reach touch. Records
    that find one are done, so all but the first rounds are small.
    """
    spark = records.sparkSession
    rest = materialize(one_per_line_id(records.where(f"abs(x) < {FARTHEST} AND abs(y) < {FARTHEST}").select("line_id", "x", "y")),
                       fresh_dir(spark, "nearest-areas"))
    circles = areas.select("area_id", "center_x", "center_y", radius_feet(F.col("radius_m")).alias("radius"))
    widest = circles.agg(F.max("radius")).first()[0]
    found = [rest.limit(0).select("line_id", F.lit(0).cast("long").alias("area_id"), F.lit(0.0).alias("distance_ft"))]
    reach = max(first_reach, widest or 0.0)
    while widest is not None and not rest.isEmpty():
        def cells(center: str):
            side = F.col("radius") + reach
            return F.explode(F.sequence(F.floor((F.col(center) - side) / reach), F.floor((F.col(center) + side) / reach)))

        placed = circles.select("*", cells("center_x").alias("cell_x")).select("*", cells("center_y").alias("cell_y"))
        near = join_small(rest.withColumns({f"cell_{c}": F.floor(F.col(c) / reach) for c in "xy"}), placed,
                          ["cell_x", "cell_y"], MAX_BROADCAST_AREA_KEYS)
        to_center = planar_distance("x", "y", F.col("center_x"), F.col("center_y"))
        distance = F.greatest(to_center - F.col("radius"), F.lit(0.0))
        best = F.min(F.struct(distance.alias("distance_ft"), to_center.alias("to_center"), "area_id"))
        done = materialize(near.where(distance <= reach).groupBy("line_id").agg(best.alias("best"))
                           .select("line_id", "best.area_id", "best.distance_ft"), fresh_dir(spark, "nearest-areas"))
        found.append(done)
        rest = materialize(rest.join(done, "line_id", "left_anti"), fresh_dir(spark, "nearest-areas"))
        reach *= 4
    return reduce(DataFrame.unionByName, found)
