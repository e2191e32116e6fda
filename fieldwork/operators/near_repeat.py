"""Near repeats: whether one incident makes another one nearby more likely in the following weeks.

Pairs of incidents are counted by distance and by time between them, and each count is compared with what it
would be if distance and time had nothing to do with each other.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.functions.geo import planar_distance, radius_feet
from fieldwork.sources.incidents import one_per_line_id

WEEK_SECONDS = 7 * 86400


def _seconds(timestamp: str) -> Column:
    """Wall-clock seconds of a timestamp without time zone."""
    return (F.col(timestamp) - F.lit("1970-01-01").cast("timestamp_ntz")).cast("interval second").cast("long")


def near_repeats(records: DataFrame, rings_m: Sequence[int] = (100, 200, 350), weeks: int = 8) -> DataFrame:
    """``ring_m, week, n_pairs, expected`` for every ring and week, from typed incident records.

    A pair counts in the smallest ring (metres) that its distance fits in, boundary included, and in the number of
    whole weeks between its times. ``expected`` is the ring's total times the week's total over the grand total,
    null without any pair. Records without a position or time take no part; each line id counts once.

    Incidents at the same place and time are one point with a count. Points meet through a grid in space and time
    whose cells are as large as the farthest pair counted, so each one is compared with its own cell and half of the
    cells around; the other half finds it. A crowded cell's partition is split by adaptive execution.
    """
    dated = records.where("x IS NOT NULL AND y IS NOT NULL AND occurred IS NOT NULL")
    points = (one_per_line_id(dated.select("line_id", "x", "y", "occurred"))
              .groupBy("x", "y", _seconds("occurred").alias("t")).agg(F.count("*").alias("n")))
    reach = radius_feet(float(max(rings_m))) * (1 + 1e-9)
    cell = [F.floor(F.col("x") / reach), F.floor(F.col("y") / reach), F.floor(F.col("t") / (weeks * WEEK_SECONDS))]
    ahead = [step for step in product((-1, 0, 1), repeat=3) if step >= (0, 0, 0)]
    steps = F.array(*(F.struct(*(F.lit(v).alias(c) for c, v in zip("xyt", step))) for step in ahead))
    theirs = points.select(*(c.alias(f"cell_{name}") for c, name in zip(cell, "xyt")), "x", "y", "t", "n")
    ours = (theirs.select("*", F.explode(steps).alias("step"))
            .select(*((F.col(f"cell_{c}") + F.col(f"step.{c}")).alias(f"cell_{c}") for c in "xyt"),
                    F.col("x").alias("x1"), F.col("y").alias("y1"), F.col("t").alias("t1"), F.col("n").alias("n1"),
                    (F.col("step") == F.struct(*(F.lit(0).alias(c) for c in "xyt"))).alias("own_cell")))
    once = ~F.col("own_cell") | (F.struct("x1", "y1", "t1") < F.struct("x", "y", "t"))
    pairs = (ours.join(theirs, ["cell_x", "cell_y", "cell_t"]).where(once)
             .select(planar_distance("x1", "y1", F.col("x"), F.col("y")).alias("distance"),
                     F.abs(F.col("t") - F.col("t1")).alias("apart"), (F.col("n") * F.col("n1")).alias("n")))
    same = points.where("n > 1").select(F.lit(0.0).alias("distance"), F.lit(0).cast("long").alias("apart"),
                                        (F.col("n") * (F.col("n") - 1) / 2).cast("long").alias("n"))
    ring = F.coalesce(*(F.when(F.col("distance") <= radius_feet(float(r)), F.lit(r)) for r in sorted(rings_m)))
    counted = (pairs.unionByName(same).select(ring.alias("ring_m"), F.floor(F.col("apart") / WEEK_SECONDS).cast("int").alias("week"), "n")
               .where(F.col("ring_m").isNotNull() & (F.col("week") < weeks))
               .groupBy("ring_m", "week").agg(F.sum("n").alias("n")))
    return _with_expected(counted, rings_m, weeks)


def _with_expected(counted: DataFrame, rings_m: Sequence[int], weeks: int) -> DataFrame:
    """Fill in the missing combinations of ring and week, and add the expected count. A few dozen rows."""
    table = counted.sparkSession.range(1).select(F.explode(F.lit(sorted(rings_m))).alias("ring_m"),
                                                 F.sequence(F.lit(0), F.lit(weeks - 1)).alias("weeks"))
    table = table.select("ring_m", F.explode("weeks").alias("week")).join(counted, ["ring_m", "week"], "left")
    n = F.coalesce("n", F.lit(0)).cast("long")
    total = {name: F.sum("n_pairs").over(Window.partitionBy(*by)) for name, by in
             (("ring", ["ring_m"]), ("week", ["week"]), ("all", [F.lit(0)]))}
    return table.select("ring_m", "week", n.alias("n_pairs")).select(
        "ring_m", "week", "n_pairs", F.when(total["all"] > 0, total["ring"] * total["week"] / total["all"]).alias("expected"))
