"""Text jobs over the ``text_lines`` corpus (one row per line), ``text_files`` (whole uploaded
documents) and ``search_terms`` (stored search requests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions.text import lower_per_character, strip_term_column, tokens
from fieldwork.operators import index, ranking, search, sketches, text
from fieldwork.plans._common import keep, output_dir, table
from fieldwork.sources.keyvalue import read_key_values, write_key_values
from fieldwork.sources.tables import fresh_dir, materialize
from fieldwork.sources.text import split_documents

DEFAULT_TERM = "tion"
DEFAULT_NEEDLE = "fact"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "text_lines")


def text_report(spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM
                ) -> tuple[DataFrame, DataFrame]:
    """The interactive text report: the corpus profile and the lines containing ``term``."""
    lines = _lines(spark, data_dir)
    hits = text.search_lines(lines, term).select("line_id", "file_name", "line_no", "line")
    return text.corpus_profile(lines), hits


def text_profile(spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM,
                 output: str | None = None) -> DataFrame:
    """One row: lines, words, distinct words, symbols, distinct symbols and distinct letters.

    In the same run the lines containing ``term`` are listed, as the interactive report does: they
    are written as Parquet to ``output`` (a fresh work folder when not given).
    """
    profile, hits = text_report(spark, data_dir, term)
    hits.write.mode("errorifexists").parquet(output_dir(spark, output, "text_report_hits"))
    return profile


def line_search(spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Every line containing the stripped ``term`` literally and case-sensitively."""
    _profile, hits = text_report(spark, data_dir, term)
    return hits


def line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n_lines`` of the corpus."""
    return text.line_count(_lines(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n_words`` of the corpus."""
    return text.word_count(_lines(spark, data_dir))


def distinct_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n_distinct_words`` of the corpus."""
    return text.distinct_word_count(_lines(spark, data_dir))


def symbol_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n_symbols`` of the corpus."""
    return text.symbol_count(_lines(spark, data_dir))


def distinct_symbol_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n_distinct_symbols`` of the corpus."""
    return text.distinct_symbol_count(_lines(spark, data_dir))


def distinct_letter_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n_distinct_letters`` of the corpus."""
    return text.distinct_letter_count(_lines(spark, data_dir))


def symbol_frequencies(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """``symbol, n`` for every code point; also written as ``symbol<TAB>n`` sorted by UTF-8 bytes
    into ``output``, which must not exist yet."""
    freq = keep(text.symbol_frequencies(_lines(spark, data_dir)), spark, "symbol_frequencies")
    write_key_values(freq, output_dir(spark, output, "symbol_frequencies"), "symbol", "n")
    return freq


def token_search(spark: SparkSession, data_dir: str, needle: str = DEFAULT_NEEDLE,
                 output: str | None = None) -> DataFrame:
    """Distinct tokens containing ``needle`` ignoring case; also written as ``token<TAB>`` lines
    sorted by UTF-8 bytes."""
    found = keep(text.matching_tokens(_lines(spark, data_dir), needle), spark, "token_search")
    write_key_values(found, output_dir(spark, output, "token_search"), "token", None)
    return found


def read_key_value_output(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the symbol counts as key-value text, then read that text back as ``key, value``."""
    folder = output_dir(spark, output, "symbol_frequencies_text")
    symbol_frequencies(spark, data_dir, folder)
    return read_key_values(spark, folder)


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.word_frequencies(_lines(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return text.top_words(_lines(spark, data_dir), k)


def letter_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.letter_frequencies(_lines(spark, data_dir))


def token_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.token_frequencies(_lines(spark, data_dir))


def file_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six corpus counts per ``file_name``."""
    return text.corpus_profile(_lines(spark, data_dir), by=("file_name",))


def symbol_frequencies_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.symbol_frequencies(_lines(spark, data_dir), by=("file_name",))


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.split_words(_lines(spark, data_dir))


def split_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.split_tokens(_lines(spark, data_dir))


def split_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.split_symbols(_lines(spark, data_dir))


def load_text_files(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Numbered lines of every uploaded document; also written as a Parquet table to ``output``."""
    lines = split_documents(table(spark, data_dir, "text_files"))
    folder = output_dir(spark, output, "text_file_lines")
    lines.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def document_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six corpus counts of every uploaded document, empty ones included."""
    return text.document_profile(table(spark, data_dir, "text_files"))


def file_line_search(spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """``file_id, line_no, line`` of every document line containing the stripped ``term``."""
    lines = split_documents(table(spark, data_dir, "text_files"))
    return text.search_lines(lines, term)


def _requests(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    return table(spark, data_dir, "search_terms").where(F.col("match_mode") == mode)


def multi_term_line_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term_id, line_id`` for every stored line-mode request and every line it matches."""
    terms = _requests(spark, data_dir, "line").select("term_id", strip_term_column("term").alias("term"))
    return search.term_matches(_lines(spark, data_dir), "line", terms, ["line_id"]).select(
        "term_id", "line_id")


def multi_needle_token_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term_id, token`` for every stored token-mode request and each distinct token containing it,
    ignoring case; the needle is used as stored."""
    needles = _requests(spark, data_dir, "token").select("term_id", lower_per_character("term").alias("term"))
    tokens = text.token_frequencies(_lines(spark, data_dir)).select("token")
    return search.term_matches(tokens, lower_per_character("token"), needles, ["token"]).select("term_id", "token")


def _keyed(kind: str):
    """Element function tagging a value with ``kind`` for a combined count."""
    return lambda value: F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("key"))


def term_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term_id, match_mode, n`` for every stored request: matching lines for line mode, matching
    token occurrences for token mode, null for any other mode, zero when nothing matches.

    With few line-mode requests the corpus is read once: each line contributes the ids of the
    requests it matches and its tokens, counted by one aggregation; token-mode needles are then
    matched against the distinct tokens only.
    """
    lines = _lines(spark, data_dir)
    requests = table(spark, data_dir, "search_terms")
    line_terms = requests.where(F.col("match_mode") == "line").select(
        "term_id", strip_term_column("term").alias("term"))
    token_terms = requests.where(F.col("match_mode") == "token").select(
        "term_id", lower_per_character("term").alias("term"))
    inlined = search.inline_terms(line_terms)
    if inlined is not None:
        per_line = F.concat(F.transform(search.matched_term_ids(F.col("line"), inlined), _keyed("line")),
                            F.transform(tokens(F.col("line")), _keyed("token")))
        # Written once and read by both branches below; otherwise each branch's filter on ``kind``
        # would be pushed under the aggregation and the corpus read twice.
        counted = materialize(lines.select(F.explode(per_line).alias("e"))
                              .groupBy(F.col("e.kind").alias("kind"), F.col("e.key").alias("key"))
                              .agg(F.count(F.lit(1)).alias("n")), fresh_dir(spark, "term_hit_counts"))
        line_hits = counted.where(F.col("kind") == "line").select(
            F.col("key").cast("long").alias("term_id"), "n")
        token_counts = counted.where(F.col("kind") == "token").select(F.col("key").alias("token"), "n")
    else:
        line_hits = (search.term_matches(lines, "line", line_terms, ["line_id"])
                     .groupBy("term_id").agg(F.count(F.lit(1)).alias("n")))
        token_counts = text.token_frequencies(lines)
    token_hits = (search.term_matches(token_counts, lower_per_character("token"), token_terms, ["n"])
                  .groupBy("term_id").agg(F.sum("n").alias("n")))
    hits = line_hits.unionByName(token_hits)
    counted_requests = requests.select("term_id", "match_mode").join(hits, "term_id", "left")
    n = F.when(F.col("match_mode").isin("line", "token"), F.coalesce(F.col("n"), F.lit(0)))
    return counted_requests.select("term_id", "match_mode", n.cast("long").alias("n"))


def word_index(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the inverted index of the line corpus to ``output`` and return it: for every word, the files and lines
    that hold it. ``index.look_up`` reads single words of it."""
    folder = output_dir(spark, output, "word_index")
    index.write_index(index.line_postings(_lines(spark, data_dir)), folder, "file_name")
    return spark.read.parquet(folder).select("word", "file_name", "n", "line_nos")


def ranked_file_search(spark: SparkSession, data_dir: str, k: int = 10, output: str | None = None) -> DataFrame:
    """The ``k`` uploaded documents that match each stored request best. Their index is written to ``output``, where
    later requests can use it without the documents (``ranking.best_files``)."""
    folder = output_dir(spark, output, "file_index")
    ranking.write_file_index(table(spark, data_dir, "text_files"), folder)
    return ranking.best_files(spark, folder, table(spark, data_dir, "search_terms"), k)


def fuzzy_token_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every stored token-mode request, the tokens of the corpus within two typing errors of it."""
    terms = table(spark, data_dir, "search_terms").where("match_mode = 'token'")
    return search.fuzzy_matches(_lines(spark, data_dir), terms)


def vocabulary_by_folder(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The estimated vocabulary of every folder. One summary for each file is written to ``output``; any other set of
    files can be worked out from there (``sketches.merged_vocabulary``)."""
    summaries = materialize(sketches.word_summaries(_lines(spark, data_dir)), output_dir(spark, output, "word_summaries"))
    return sketches.merged_vocabulary(sketches.by_folder(summaries), "folder")
