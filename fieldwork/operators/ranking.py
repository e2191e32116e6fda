"""Ranking whole documents for search requests by BM25, from a stored index of their words.

The index is built once. A request then reads the postings of its own words only, never the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.functions import with_once
from fieldwork.functions.text import words
from fieldwork.operators.areas import join_small
from fieldwork.operators.index import bucket, write_index

# BM25: how soon repeats of a word stop counting, and how much long documents are held back.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75
#: Up to this many query words are sent to every task; more are matched by a shuffled join.
MAX_BROADCAST_WORDS = 100_000


def write_file_index(files: DataFrame, path: str) -> None:
    """Index the words of every ``body``, lower-cased, in the new folder ``path``: postings ``word, file_id, tf,
    length`` under ``words``, the number of files and their mean length in words under ``totals``.

    Words are runs of ASCII letters, found before lower-casing. An empty file has one posting without a word.
    """
    split = with_once(files.select("file_id", "body"), "words", F.coalesce(words("body"), F.array().cast("array<string>")))
    counts = (split.select("file_id", F.size("words").alias("length"), F.explode_outer("words").alias("word"))
              .groupBy("file_id", "length", F.lower("word").alias("word")).agg(F.count("word").alias("tf")))
    write_index(counts, f"{path}/words", "file_id")
    lengths = files.sparkSession.read.parquet(f"{path}/words").groupBy("file_id").agg(F.max("length").alias("length"))
    totals = lengths.agg(F.count("*").alias("n_files"), F.avg("length").alias("mean_length"))
    totals.write.mode("errorifexists").parquet(f"{path}/totals")


def best_files(spark: SparkSession, path: str, requests: DataFrame, k: int = 10) -> DataFrame:
    """``term_id, rank, file_id, score``: the ``k`` files that match each request best, by the index in ``path``.

    The query is the set of distinct words of ``term``, ignoring the case of ASCII letters. Only files that hold one
    of them are ranked; of equal scores, rounded to six decimals, the smaller ``file_id`` comes first.
    """
    query = requests.select("term_id", F.explode(F.transform(words("term"), F.lower)).alias("word")).distinct()
    query = query.withColumn("bucket", bucket("word"))
    postings = join_small(spark.read.parquet(f"{path}/words"), query.select("bucket", "word").distinct(),
                          ["bucket", "word"], MAX_BROADCAST_WORDS)
    holders = postings.groupBy("word").agg(F.count("*").alias("df"))
    totals = spark.read.parquet(f"{path}/totals").first()
    df, tf = F.col("df"), F.col("tf")
    rarity = F.log(1 + (totals["n_files"] - df + 0.5) / (df + 0.5))
    held_back = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(totals["mean_length"]))
    weight = rarity * tf * (1 + SATURATION) / (tf + held_back)
    scores = (join_small(postings, query.join(holders, "word"), ["bucket", "word"], MAX_BROADCAST_WORDS)
              .groupBy("term_id", "file_id").agg(F.round(F.sum(weight), 6).alias("score")))
    # Spark keeps the first k of each task before it brings a request's files together.
    order = Window.partitionBy("term_id").orderBy(F.desc("score"), "file_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "term_id", "rank", "file_id", "score")
