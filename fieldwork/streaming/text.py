"""Streaming text jobs: standing line search and running character counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fieldwork.functions.text import contains_literal, strip_term
from fieldwork.operators.text import symbol_frequencies as symbol_counts
from fieldwork.plans.incremental import stored_counts
from fieldwork.sources import increments
from fieldwork.streaming.sources import FILES_PER_BATCH, TEXT_LINES, arriving, epoch, run

SYMBOL_COUNTS = StructType([StructField("symbol", StringType()), StructField("n", LongType())])


def line_search(spark: SparkSession, landing: str, output: str, checkpoint: str, term: str = "tion",
                trigger_once: bool = True,
                files_per_batch: int = FILES_PER_BATCH):
    """Append every arriving line that contains the stripped ``term`` to ``output``."""
    lines = arriving(spark, landing, TEXT_LINES, files_per_batch)
    hits = lines.where(contains_literal("line", strip_term(term))).select(
        "line_id", "file_name", "line_no", "line")
    writer = (hits.writeStream.outputMode("append").format("parquet")
              .option("path", output).option("checkpointLocation", checkpoint))
    return run(writer, trigger_once)


def symbol_frequencies(spark: SparkSession, landing: str, store_dir: str, checkpoint: str,
                       trigger_once: bool = True,
                       files_per_batch: int = FILES_PER_BATCH):
    """Running count of every code point over the lines seen so far; each micro-batch appends the counts of its
    lines. The stream keeps no state of its own."""
    increments.create(spark, store_dir, SYMBOL_COUNTS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        increments.append(symbol_counts(batch), store_dir, epoch(batch_id))

    writer = (arriving(spark, landing, TEXT_LINES, files_per_batch).writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    return run(writer, trigger_once)


def read_symbol_frequencies(spark: SparkSession, store_dir: str) -> DataFrame:
    return stored_counts(spark, store_dir, "symbol", SYMBOL_COUNTS)
