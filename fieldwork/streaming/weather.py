"""Streaming yearly minimum temperature with a reject output.

Each micro-batch appends the minimum of every year it touches, and its malformed lines to the reject table; a year's
value is the smallest of its minima. No reading is dropped for arriving late: a reading of any year updates that year
whenever it arrives. The stream keeps no state of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fieldwork.plans.incremental import MINIMA_SCHEMA, batch_minima, stored_minima
from fieldwork.sources import increments
from fieldwork.sources import weather as src
from fieldwork.streaming.sources import FILES_PER_BATCH, WEATHER_LINES, arriving, epoch, run

REJECTS_SCHEMA = StructType([StructField("line_id", LongType()), StructField("source_file", StringType()),
                             StructField("reason", StringType()), StructField("line", StringType())])


def yearly_min_temperature(spark: SparkSession, landing: str, store_dir: str, checkpoint: str,
                           trigger_once: bool = True,
                           files_per_batch: int = FILES_PER_BATCH):
    minima, rejects = f"{store_dir}/minima", f"{store_dir}/rejects"
    increments.create(spark, minima, MINIMA_SCHEMA)
    increments.create(spark, rejects, REJECTS_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        increments.append(batch_minima(batch), minima, epoch(batch_id))
        increments.append(src.weather_rejects(batch), rejects, epoch(batch_id))

    writer = (arriving(spark, landing, WEATHER_LINES, files_per_batch).writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    return run(writer, trigger_once)


def read_minima(spark: SparkSession, store_dir: str) -> DataFrame:
    return stored_minima(spark, f"{store_dir}/minima")


def read_rejects(spark: SparkSession, store_dir: str) -> DataFrame:
    """Malformed lines, each once however often it was delivered."""
    return increments.read(spark, f"{store_dir}/rejects", REJECTS_SCHEMA).drop("unit").distinct()
