"""Finding benchmark items that have leaked into documents.

Each document is looked at through windows as long as the items are. A window's SimHash fingerprint, made
from its words, is looked up among the fingerprints of the items of that length. The lookup cuts
fingerprints into blocks: two that differ in at most ``RADIUS`` bits must have a block in which they differ
in at most one, so trying each block with every single bit flipped finds all of them. What is found is
confirmed by the exact weighted similarity of the five-word shingles: shared occurrences over all
occurrences.

Windows without enough shingles of any item cannot pass that test and get no fingerprint. Where a document
ends inside a window, the shorter window is compared. Everything here is made of DataFrame functions and runs
inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.functions import with_once
from fieldwork.operators.areas import join_small
from fieldwork.sources.tables import fresh_dir, materialize

SHINGLE_WORDS = 5
RADIUS, BLOCKS = 15, 8
_BITS = 64 // BLOCKS
#: Up to this many rows on items or candidate documents are sent to every task; more are shuffled.
MAX_BROADCAST_ROWS = 1_000_000


def _words(text: Column) -> Column:
    """Hashes of the lower-cased words of a text, an empty array for none."""
    white = " \t\n\x0b\f\r"
    trimmed = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(white))
    words = F.transform(F.split(trimmed, r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w))
    return F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(words)


def _shingles(words: Column) -> Column:
    """Hashes of all runs of five words."""
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS),
                         lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE_WORDS))))
    return F.when(F.size(words) >= SHINGLE_WORDS, hashes).otherwise(F.array().cast("array<bigint>"))


def _simhash(words: Column) -> Column:
    """64-bit fingerprint: each bit is what most word hashes have there."""
    def majority(bit: Column) -> Column:
        ones = F.aggregate(words, F.lit(0), lambda total, h: total + F.bit_get(h, bit).cast("int"))
        return F.when(2 * ones > F.size(words), F.call_function("shiftleft", F.lit(1).cast("long"), bit)) \
            .otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(63)), majority), F.lit(0).cast("long"),
                       lambda total, bit: total.bitwiseOR(bit))


def _blocks(fingerprint: Column, flips: list[int]) -> Column:
    """Each block of a fingerprint under each of ``flips``, as ``block * 2 ** _BITS + value``."""
    return F.array(*(F.lit(b << _BITS) + F.shiftrightunsigned(fingerprint, b * _BITS)
                     .bitwiseAND(F.lit((1 << _BITS) - 1)).bitwiseXOR(F.lit(flip))
                     for b in range(BLOCKS) for flip in flips))


def _similarity(a: Column, b: Column) -> Column:
    """Shared occurrences of two arrays over the occurrences in either."""
    shared = F.aggregate(F.array_distinct(a), F.lit(0), lambda total, x: total + F.least(
        F.size(F.filter(a, lambda y: y == x)), F.size(F.filter(b, lambda y: y == x))))
    return F.when(a == b, F.lit(1.0)).otherwise(shared / (F.size(a) + F.size(b) - shared))


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.75) -> DataFrame:
    """``doc_id, item_id, first_word, n_words, similarity``: the best window of each document that is at
    least ``threshold`` similar to an item, the first of equals; words are counted from 0. ``n_words`` is less
    than the item has if the document ends first.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns are
    ignored. Items of fewer than five words have no shingle and match nothing, like null and empty texts.
    Repeated rows give the same rows as one.
    """
    spark = docs.sparkSession
    items = with_once(benchmark.select("item_id", "text").distinct(), "item_words", _words(F.col("text")))
    items = (items.where(F.size("item_words") >= SHINGLE_WORDS)
             .select("item_id", F.size("item_words").alias("n_words"), _shingles(F.col("item_words")).alias("item"),
                     _simhash(F.col("item_words")).alias("item_print")))
    items = materialize(items, fresh_dir(spark, "benchmark-items"))

    n = F.col("n_words") - SHINGLE_WORDS + 1

    def need(start: Column) -> Column:
        """So many shingles of a window must be those of an item of its length, or it cannot pass."""
        both = n + F.least(n, F.col("n_shingles") - start)
        return F.greatest(F.ceil(threshold / (1 + threshold) * both - 1e-9).cast("int"), F.lit(1))

    known = items.select(F.explode("item").alias("shingle"), "n_words").distinct()
    words = with_once(docs.select("doc_id", "text"), "words", _words(F.col("text")))
    places = words.select("doc_id", (F.size("words") - SHINGLE_WORDS + 1).alias("n_shingles"),
                          F.posexplode(_shingles(F.col("words"))).alias("at", "shingle"))
    hits = join_small(places, known, "shingle", MAX_BROADCAST_ROWS)
    spots = hits.groupBy("doc_id", "n_shingles", "n_words").agg(F.sort_array(F.collect_set("at")).alias("at")).where(
        F.size("at") >= F.ceil(threshold * n - 1e-9))
    starts = F.filter("at", lambda x, i: F.get(F.col("at"), i + need(x) - 1) - x < n)
    windows = spots.select("doc_id", "n_words", starts.alias("starts")).where(F.size("starts") > 0)
    found = materialize(windows.groupBy("doc_id").agg(F.collect_list(F.struct("n_words", "starts")).alias("windows")),
                        fresh_dir(spark, "leak-windows"))

    texts = join_small(docs.select("doc_id", "text"), found, "doc_id", MAX_BROADCAST_ROWS)
    each = (with_once(texts, "words", _words(F.col("text"))).select("doc_id", "words", F.explode("windows").alias("w"))
            .select("doc_id", "words", F.col("w.n_words").alias("n_words"), F.explode("w.starts").alias("first_word"))
            .select("doc_id", "n_words", "first_word",
                    F.slice("words", F.col("first_word") + 1, F.col("n_words")).alias("window")))
    prints = with_once(each, "print", _simhash(F.col("window")))
    near = [0, *(1 << b for b in range(_BITS))]
    index = items.select("*", F.explode(_blocks(F.col("item_print"), near)).alias("block"))
    close = (join_small(prints.select("*", F.explode(_blocks(F.col("print"), [0])).alias("block")), index,
                        ["n_words", "block"], MAX_BROADCAST_ROWS)
             .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
             .dropDuplicates(["doc_id", "first_word", "item_id", "n_words"]))
    scored = with_once(close, "shingles", _shingles(F.col("window"))).select(
        "doc_id", "item_id", "first_word", F.size("window").alias("size"),
        _similarity(F.col("shingles"), F.col("item")).alias("similarity"))
    best = scored.where(F.col("similarity") >= threshold).groupBy("doc_id", "item_id").agg(
        F.max(F.struct("similarity", (-F.col("first_word")).alias("before"), "size")).alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.before")).alias("first_word"),
                       F.col("best.size").alias("n_words"), "best.similarity")


def drop_leaked(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.75) -> DataFrame:
    """``docs`` without those that hold a benchmark item, all columns unchanged; null ids stay."""
    leaked = materialize(find_leaks(docs, benchmark, threshold).select("doc_id").distinct(),
                         fresh_dir(docs.sparkSession, "leaked-documents"))
    if leaked.count() <= MAX_BROADCAST_ROWS:
        leaked = F.broadcast(leaked)
    return docs.join(leaked, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
