"""Spelling variants: words of a corpus that differ by one letter, and the frequent form behind each rare one.

Letters are hashed to eight symbols, which turns every word into a short code. Two words that are one edit apart
have codes that are equal or one edit apart, and over eight symbols the one-edit neighbourhood of a code is small
enough to write out. Joining the neighbourhoods with the codes of the vocabulary gives candidate pairs, which the
words themselves confirm. No word is compared with the whole vocabulary, and no group of words with itself.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.sources.tables import fresh_dir, materialize

#: Letters of a word, once A-Z are lower-cased: a to z and U+00C0 to U+00FF.
LETTERS = "".join(map(chr, [*range(97, 123), *range(0xC0, 0x100)]))
SYMBOLS = "01234567"
#: Distinct words that a task counts before it passes the counts on.
MAX_COUNTED = 200_000


def count_words(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """``word, n``: how often each word of at least ``min_length`` letters occurs in the column ``text``."""
    word = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()),
                                               pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in pc.ascii_lower(batch.column(0)):
                counts.update(word.findall(text.as_py() or ""))
                if len(counts) > MAX_COUNTED:
                    yield counted()
                    counts.clear()
        yield counted()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def reduced(word: Column) -> Column:
    """The code of a word: every letter replaced by one of eight symbols."""
    return F.translate(word, LETTERS, "".join(SYMBOLS[ord(c) % len(SYMBOLS)] for c in LETTERS))


def neighbourhood(code: Column) -> Column:
    """All codes that ``code`` has an edge to, itself included, as an array without repeats.

    An edge joins codes one edit apart. Each is listed at one of its ends: a deletion at the longer code (it is an
    insertion at the other), a replacement at the code with the smaller symbol. So joining the neighbourhoods of
    all codes with all codes finds every edge once.
    """
    places = F.sequence(F.lit(1), F.length(code))

    def around(i: Column, symbol: Column) -> Column:
        return F.concat(code.substr(F.lit(1), i - 1), symbol, code.substr(i + 1, F.length(code)))

    larger = F.array(*(F.lit(s) for s in SYMBOLS))
    replaced = F.flatten(F.transform(places, lambda i: F.transform(
        F.filter(larger, lambda s: s > code.substr(i, F.lit(1))), lambda s: around(i, s))))
    deleted = F.array_distinct(F.transform(places, lambda i: around(i, F.lit(""))))
    return F.concat(F.array(code), replaced, deleted)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n, other, other_n``: every pair of words exactly one inserted, deleted or replaced letter apart,
    once in each direction. ``vocabulary`` has distinct words and their counts, ``word, n``."""
    code = reduced(F.col("word"))
    edges = vocabulary.withColumn("code", code).select("word", "n", F.explode(
        F.transform(neighbourhood(F.col("code")), lambda c: F.xxhash64(c))).alias("key"))
    codes = vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.xxhash64(code).alias("key"))
    # Words of equal code meet twice, once from each side.
    once = (F.col("word") < F.col("other")) | (reduced(F.col("word")) != reduced(F.col("other")))
    pairs = edges.join(codes, "key").where((F.levenshtein("word", "other", 1) == 1) & once)
    sides = F.array(F.struct("word", "n", "other", "other_n"),
                    F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"),
                             F.col("word").alias("other"), F.col("n").alias("other_n")))
    return pairs.select(F.inline(sides))


def _roots(forms: DataFrame, hops: int) -> DataFrame:
    """``word, root``: the last word reached from each by following ``forms`` (``word, form``), at most ``hops``
    steps long. Every round doubles the distance."""
    links = forms.withColumnRenamed("form", "root")
    for _ in range(math.ceil(math.log2(max(hops, 1)))):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = materialize(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
                            fresh_dir(forms.sparkSession, "spelling-roots"))
    return links


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n``: one row for every word of the column ``text`` that has at least
    ``min_length`` letters and occurs at least ``min_count`` times.

    ``n_near`` counts the words one letter apart. ``form`` is the most frequent of them (ties: first in code-point
    order) if it is at least ``ratio`` (2 or more) times as frequent as the word, else null. ``root`` follows forms
    to the last. Only A-Z are lower-cased; letters are those of ``LETTERS``. Null and empty texts have no words.
    """
    spark = docs.sparkSession
    words = materialize(count_words(docs, min_length).where(F.col("n") >= min_count), fresh_dir(spark, "spelling-words"))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = near_words(words).groupBy("word").agg(F.max("n").alias("n"), F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= ratio * F.col("n")
    near = materialize(near.select("word", "n_near", F.when(frequent, F.col("best.other")).alias("form"),
                                   F.when(frequent, -F.col("best.less")).alias("form_n")),
                       fresh_dir(spark, "spelling-near"))
    # A form is `ratio` times as frequent as its word, which bounds the length of a chain of forms.
    most = words.agg(F.max("n")).first()[0] or 1
    roots = _roots(near.where("form is not null").select("word", "form"), int(math.log(most, ratio)) + 1)
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")
