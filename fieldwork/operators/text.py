"""Text operators: split lines into words, tokens or symbols; count them; profile and search a corpus.

Every operator takes a DataFrame with a ``line`` column (other columns are carried where noted) and
returns a lazy DataFrame. Counting explodes and aggregates in the same stage, so only partial counts
are shuffled, never one row per character.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.functions import with_once
from fieldwork.functions.text import (
    body_lines,
    contains_ignoring_case,
    contains_literal,
    is_letter,
    strip_term,
    symbols,
    tokens,
    words,
)
from fieldwork.functions.text import symbol_count as line_symbols

PROFILE_COLUMNS = ("n_lines", "n_words", "n_distinct_words", "n_symbols", "n_distinct_symbols",
                   "n_distinct_letters")


def _positions(lines: DataFrame, array: Column, name: str, id_col: str) -> DataFrame:
    exploded = lines.select(id_col, F.posexplode(array).alias("pos", name))
    return exploded.select(id_col, F.col("pos").cast("int").alias("pos"), name)


def split_words(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """``id_col, pos, word``: one row per word occurrence, ``pos`` 0-based within the line."""
    return _positions(lines, words(line_col), "word", id_col)


def split_tokens(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """``id_col, pos, token``: one row per token occurrence, punctuation attached."""
    return _positions(lines, tokens(line_col), "token", id_col)


def split_symbols(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """``id_col, pos, symbol``: one row per code point; a blank line gives one row with ``''``."""
    return _positions(lines, symbols(line_col), "symbol", id_col)


def _frequencies(lines: DataFrame, array: Column, name: str, by: Sequence[str] = ()) -> DataFrame:
    exploded = lines.select(*by, F.explode(array).alias(name))
    return exploded.groupBy(*by, name).agg(F.count(F.lit(1)).alias("n"))


def word_frequencies(lines: DataFrame, line_col: str = "line", by: Sequence[str] = ()) -> DataFrame:
    """``*by, word, n``: occurrences of every distinct word, case-sensitive."""
    return _frequencies(lines, words(line_col), "word", by)


def token_frequencies(lines: DataFrame, line_col: str = "line", by: Sequence[str] = ()) -> DataFrame:
    """``*by, token, n``: occurrences of every distinct token, compared exactly."""
    return _frequencies(lines, tokens(line_col), "token", by)


def symbol_frequencies(lines: DataFrame, line_col: str = "line", by: Sequence[str] = ()) -> DataFrame:
    """``*by, symbol, n``: occurrences of every code point; blank lines count under ``''``."""
    return _frequencies(lines, symbols(line_col), "symbol", by)


def letter_frequencies(lines: DataFrame, line_col: str = "line", by: Sequence[str] = ()) -> DataFrame:
    """``*by, letter, n``: occurrences of each ASCII letter, upper and lower case apart."""
    letters = F.regexp_extract_all(F.col(line_col), F.lit("[A-Za-z]"), 0)
    return _frequencies(lines, letters, "letter", by)


def top_words(lines: DataFrame, k: int = 100, line_col: str = "line") -> DataFrame:
    """``rank, word, n``: the ``k`` most frequent words, ties broken by the word's UTF-8 order.

    The sort-and-limit keeps a top-``k`` heap per task and merges only those, so no task sees the
    whole vocabulary.
    """
    freq = word_frequencies(lines, line_col)
    top = freq.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    # At most k rows remain; ranking them is a bounded single-partition step.
    ranked = top.coalesce(1).withColumn(
        "rank", F.row_number().over(_rank_window()).cast("int"))
    return ranked.select("rank", "word", "n")


def _rank_window() -> Window:
    return Window.orderBy(F.col("n").desc(), F.col("word").asc())


def corpus_profile(lines: DataFrame, line_col: str = "line", by: Sequence[str] = ()) -> DataFrame:
    """``*by`` and the six corpus counts; with no ``by`` exactly one row, zeros for no input.

    n_lines (blank lines included), n_words, n_distinct_words (case-sensitive), n_symbols (sum of
    max(code-point length, 1)), n_distinct_symbols (plus one for the empty symbol of a blank line) and
    n_distinct_letters. One scan: each line gives its distinct words and symbols, the first of them with the line's
    plain counts. A first aggregation removes repeats per group, a second counts them.
    """
    line = F.col(line_col)
    split = with_once(lines.select(*by, line_col), "_words", words(line))
    split = with_once(split, "_own", F.array_distinct("_words")).select(
        *by, F.size("_words").alias("words"), line_symbols(line).alias("symbols"), F.size("_own").alias("own"),
        F.posexplode(F.concat("_own", F.array_distinct(symbols(line)))).alias("pos", "value"))
    first = F.col("pos") == 0
    per_value = split.groupBy(*by, (F.col("pos") < F.col("own")).alias("is_word"), "value").agg(
        F.count_if(first).alias("lines"), F.sum(F.when(first, F.col("words")).otherwise(0)).alias("words"),
        F.sum(F.when(first, F.col("symbols")).otherwise(0)).alias("symbols"))
    is_word, none = F.col("is_word"), F.lit(0).cast("long")
    profile = per_value.groupBy(*by).agg(
        F.coalesce(F.sum("lines"), none).alias("n_lines"),
        F.coalesce(F.sum("words"), none).alias("n_words"),
        F.count_if(is_word).alias("n_distinct_words"),
        F.coalesce(F.sum("symbols"), none).alias("n_symbols"),
        F.count_if(~is_word).alias("n_distinct_symbols"),
        F.count_if(~is_word & is_letter(F.col("value"))).alias("n_distinct_letters"),
    )
    return profile.select(*by, *PROFILE_COLUMNS)


def document_profile(files: DataFrame, body_col: str = "body", id_cols: Sequence[str] = ("file_id",)
                     ) -> DataFrame:
    """The six corpus counts of each whole-file body, lines ending at LF, CR or CRLF.

    A body is one row, so everything is computed inside the row with array functions: no shuffle.
    Words never cross a line ending, so the words of a body are the words of its lines.
    """
    body = F.col(body_col)
    body_line_array = body_lines(body)
    body_words = words(body)
    chars = F.array_distinct(F.filter(F.split(body, ""),
                                      lambda s: (s != "") & (s != "\r") & (s != "\n")))
    has_blank = F.exists(body_line_array, lambda l: l == "")
    n_symbols = F.aggregate(body_line_array, F.lit(0).cast("long"),
                            lambda acc, l: acc + line_symbols(l))
    return files.select(
        *id_cols,
        F.size(body_line_array).cast("long").alias("n_lines"),
        F.size(body_words).cast("long").alias("n_words"),
        F.size(F.array_distinct(body_words)).cast("long").alias("n_distinct_words"),
        n_symbols.alias("n_symbols"),
        (F.size(chars) + F.when(has_blank, 1).otherwise(0)).cast("long").alias("n_distinct_symbols"),
        F.size(F.filter(chars, is_letter)).cast("long").alias("n_distinct_letters"),
    )


def search_lines(lines: DataFrame, term: str, line_col: str = "line") -> DataFrame:
    """Rows whose line contains the term (stripped of U+0000-U+0020 at both ends) literally and
    case-sensitively; an empty term matches every line. All input columns are kept."""
    return lines.where(contains_literal(line_col, strip_term(term)))


def filter_tokens(tokens_df: DataFrame, needle: str, token_col: str = "token") -> DataFrame:
    """Token rows whose lower-case form contains the lower-case needle; spelling kept."""
    return tokens_df.where(contains_ignoring_case(token_col, needle))


def filter_letters(symbols_df: DataFrame, symbol_col: str = "symbol") -> DataFrame:
    """Symbol rows that are ASCII letters."""
    return symbols_df.where(is_letter(symbol_col))


def _one_count(lines: DataFrame, name: str, line_col: str) -> DataFrame:
    return corpus_profile(lines, line_col).select(name)


def line_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``n_lines``: lines, blank ones included (one row, 0 for no input)."""
    return lines.agg(F.count(F.lit(1)).alias("n_lines"))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``n_words``: word occurrences (one row)."""
    return lines.agg(F.coalesce(F.sum(F.size(words(line_col))), F.lit(0)).cast("long").alias("n_words"))


def symbol_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``n_symbols``: sum over lines of max(code-point length, 1) (one row)."""
    return lines.agg(F.coalesce(F.sum(line_symbols(line_col)), F.lit(0)).cast("long").alias("n_symbols"))


def distinct_word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``n_distinct_words``: exact, case-sensitive vocabulary size (one row)."""
    return _one_count(lines, "n_distinct_words", line_col)


def distinct_symbol_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``n_distinct_symbols``: distinct code points, plus one for a blank line (one row)."""
    return _one_count(lines, "n_distinct_symbols", line_col)


def distinct_letter_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``n_distinct_letters``: distinct ASCII letters present, at most 52 (one row)."""
    return _one_count(lines, "n_distinct_letters", line_col)


def distinct_matching_tokens(lines: DataFrame, needle: str, line_col: str = "line") -> DataFrame:
    """``token``: distinct tokens whose lower-case form contains the lower-case needle."""
    return matching_tokens(lines, needle, line_col)


def matching_tokens(lines: DataFrame, needle: str, line_col: str = "line") -> DataFrame:
    """``token``: distinct tokens whose lower-case form contains the lower-case needle."""
    all_tokens = lines.select(F.explode(tokens(line_col)).alias("token"))
    return all_tokens.where(contains_ignoring_case("token", needle)).distinct()
