"""Bursts: incidents that follow each other closely in one map area, reported once each burst is over.

Arrival time is the stream's clock. An incident that arrives a ``gap`` or more after it occurred is dropped as late, so
a burst that ended two gaps ago can't grow any more and is reported. Only open bursts, one row each, are carried from
one micro-batch to the next, so neither history nor its size matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from fieldwork.operators.areas import incidents_in_areas
from fieldwork.sources import increments
from fieldwork.sources import incidents as src
from fieldwork.sources.tables import fresh_dir, materialize
from fieldwork.streaming.sources import FILES_PER_BATCH, INCIDENT_LINES, arriving, epoch, run

BURSTS = StructType([StructField("area_id", LongType()), StructField("burst_start", TimestampNTZType()),
                     StructField("burst_end", TimestampNTZType()), StructField("n", LongType())])


def joined_bursts(parts: DataFrame, gap_hours: int) -> DataFrame:
    """Bursts and single incidents (a burst of one) joined where less than ``gap_hours`` lie between them."""
    by_start = Window.partitionBy("area_id").orderBy("burst_start", "burst_end")
    before = F.max("burst_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("burst_start") >= before + F.expr(f"INTERVAL {gap_hours} HOURS"), F.lit(True))
    numbered = parts.withColumn("apart", apart.cast("int")).withColumn("burst", F.sum("apart").over(
        by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("area_id", "burst").agg(
        F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"), F.sum("n").alias("n")).drop("burst")


def incident_bursts(spark: SparkSession, landing: str, areas: DataFrame, output: str, checkpoint: str,
                    gap_hours: int = 24, trigger_once: bool = True, files_per_batch: int = FILES_PER_BATCH):
    """Append ``area_id, burst_start, burst_end, n`` to ``output/closed`` for every burst that is over.

    A burst is a longest run of an area's incidents in which each follows the one before by less than ``gap_hours``.
    Lines must arrive in the order of ``received_at``. Each line id counts once.
    """
    increments.create(spark, f"{output}/closed", BURSTS)
    increments.create(spark, f"{output}/open/{epoch(-1)}", BURSTS)
    gap = F.expr(f"INTERVAL {gap_hours} HOURS")

    def advance(batch: DataFrame, batch_id: int) -> None:
        records = src.parse_incident_lines(batch).where(F.col("received_at") < F.col("occurred") + gap)
        in_areas = incidents_in_areas(records, areas).select("area_id", "line_id")
        new = in_areas.join(records.select("line_id", "occurred"), "line_id").select(
            "area_id", F.col("occurred").alias("burst_start"), F.col("occurred").alias("burst_end"),
            F.lit(1).cast("long").alias("n"))
        earlier = increments.read(spark, f"{output}/open/{epoch(batch_id - 1)}", BURSTS).drop("unit")
        bursts = materialize(joined_bursts(earlier.unionByName(new), gap_hours), fresh_dir(spark, "bursts"))
        clock = batch.agg(F.max("received_at")).first()[0]
        over = F.coalesce(F.col("burst_end") + gap + gap <= F.lit(clock).cast("timestamp_ntz"), F.lit(False))
        increments.append(bursts.where(over), f"{output}/closed", epoch(batch_id))
        increments.append(bursts.where(~over), f"{output}/open/{epoch(batch_id)}", epoch(batch_id))

    lines = arriving(spark, landing, INCIDENT_LINES, files_per_batch).dropDuplicates(["line_id"])
    return run(lines.writeStream.foreachBatch(advance).option("checkpointLocation", checkpoint), trigger_once)


def read_bursts(spark: SparkSession, output: str) -> DataFrame:
    return increments.read(spark, f"{output}/closed", BURSTS).drop("unit")
