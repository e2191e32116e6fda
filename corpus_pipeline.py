"""Cleaning and packing a corpus for training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; it is written and read again before the
next one. All but the last keep the columns of ``documents``: toxic documents go, one document of each group of
near duplicates stays, documents that hold benchmark items go, credentials are covered, and what is left is
packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm import decontamination, near_duplicates, packing, secret_scan, toxicity
from fieldwork.sources.tables import fresh_dir, materialize, read_table


#: Documents handed to a Python worker at a time; the default of 10,000 takes much memory with whole texts.
BATCH_ROWS = 2000


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return toxicity.reject_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.drop_leaked(docs, read_table(spark, sf_dir, "benchmark"))


def cover_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return secret_scan.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece with its place and the checksum of its ids."""
    return packing.pack_documents(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", cover_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), fresh_dir(spark, f"pipeline-{name.replace(' ', '-')}"))
    return docs
