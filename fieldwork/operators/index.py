"""A stored inverted index: for every word, where it occurs, laid out so that one word is read alone.

Postings are dealt into folders by a hash of their word, and inside a folder they are sorted by word. Looking a word
up reads its folder only, and there only the row groups whose range of words holds it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions.text import words

#: Folders of an index. A written index can only be read with the number it was written with.
BUCKETS = 64


def bucket(word: str | Column) -> Column:
    """The folder that holds a word's postings."""
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def line_postings(lines: DataFrame) -> DataFrame:
    """``word, file_name, n, line_nos``: occurrences of every word in every file, and the lines that hold it.

    Words are case-sensitive. Each task sends one row for a word and file, however often the word occurs there.
    """
    found = lines.select("file_name", "line_no", F.explode(words("line")).alias("word"))
    return found.groupBy("word", "file_name").agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_set("line_no")).alias("line_nos"))


def write_index(postings: DataFrame, path: str, place: str) -> None:
    """Write postings, which have a column ``word``, as an index to the new folder ``path``.

    ``place`` names what a word is found in. Rows are dealt by range of word and place, so a word that occurs
    everywhere is written by several tasks.
    """
    keyed = postings.withColumn("bucket", bucket("word"))
    (keyed.repartitionByRange("bucket", "word", place).sortWithinPartitions("bucket", "word", place)
     .write.mode("errorifexists").partitionBy("bucket").parquet(path))


def look_up(spark: SparkSession, path: str, chosen: Sequence[str]) -> DataFrame:
    """The postings of the ``chosen`` words, from their folders alone."""
    folders = [bucket(F.lit(word)) for word in chosen]
    index = spark.read.parquet(path)
    return index.where(F.col("bucket").isin(*folders) & F.col("word").isin(*chosen)).drop("bucket")
