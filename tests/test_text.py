"""Text operators on the shipped nine-line sample and on edge cases built here."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fieldwork.operators import text as ops
from fieldwork.plans import text as jobs
from fieldwork.sources.text import read_lines, split_documents, split_lines
from tests.tables import text_rows, write_tables

# The nine-line sample: LF endings, line 8 blank, no final newline.
SAMPLE = "ABCD\nEFGH\nIJK LMN OP;/\nQRST U\nV WXYZ\nWXYZ\nabcd\n\ncool beans"


def _lines(spark, lines):
    return spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id long, line string")


def sample(spark):
    return _lines(spark, SAMPLE.split("\n"))


def test_sample_profile(spark):
    row = ops.corpus_profile(sample(spark)).first().asDict()
    assert row == {"n_lines": 9, "n_words": 13, "n_distinct_words": 12, "n_symbols": 51,
                   "n_distinct_symbols": 39, "n_distinct_letters": 35}


def test_single_counts_match_profile(spark):
    lines = sample(spark)
    assert ops.line_count(lines).first()[0] == 9
    assert ops.word_count(lines).first()[0] == 13
    assert ops.distinct_word_count(lines).first()[0] == 12
    assert ops.symbol_count(lines).first()[0] == 51
    assert ops.distinct_symbol_count(lines).first()[0] == 39
    assert ops.distinct_letter_count(lines).first()[0] == 35


def test_sample_symbol_frequencies(spark):
    freq = {r["symbol"]: r["n"] for r in ops.symbol_frequencies(sample(spark)).collect()}
    assert freq[" "] == 5
    assert all(freq[c] == 2 for c in "WXYZabco")
    assert freq[""] == 1
    assert sum(1 for n in freq.values() if n == 1) == 30
    assert sum(freq.values()) == 51 and len(freq) == 39


def test_sample_search_and_tokens(spark):
    lines = sample(spark)
    assert ops.search_lines(lines, "WXYZ").count() == 2
    assert ops.search_lines(lines, "wxyz").count() == 0
    assert ops.search_lines(lines, "").count() == 9
    assert ops.search_lines(lines, " \tWXYZ\n").count() == 2
    assert ops.distinct_matching_tokens(lines, "fact").count() == 0
    assert sorted(r[0] for r in ops.distinct_matching_tokens(lines, "bc").collect()) == ["ABCD", "abcd"]
    assert [r[0] for r in ops.distinct_matching_tokens(lines, "op").collect()] == ["OP;/"]


def test_empty_corpus(spark):
    empty = _lines(spark, [])
    assert ops.corpus_profile(empty).first().asDict() == dict.fromkeys(ops.PROFILE_COLUMNS, 0)
    assert ops.symbol_frequencies(empty).count() == 0
    assert ops.distinct_matching_tokens(empty, "a").count() == 0


def test_blank_line_is_one_empty_symbol(spark):
    lines = _lines(spark, [""])
    assert ops.corpus_profile(lines).first().asDict() == {
        "n_lines": 1, "n_words": 0, "n_distinct_words": 0, "n_symbols": 1,
        "n_distinct_symbols": 1, "n_distinct_letters": 0}
    assert [tuple(r) for r in ops.split_symbols(lines).collect()] == [(0, 0, "")]


def test_word_rule(spark):
    got = [r["word"] for r in ops.split_words(_lines(spark, ["don't x2y naïve"])).orderBy("pos").collect()]
    assert got == ["don", "t", "x", "y", "na", "ve"]


def test_token_rule_and_case(spark):
    lines = _lines(spark, ["Fact fact, fact fact artiFACT face", "a\x0bb c", "x　y z\fw"])
    assert sorted(r[0] for r in ops.distinct_matching_tokens(lines, "fact").collect()) == [
        "Fact", "artiFACT", "fact", "fact,"]
    tokens = {r["line_id"]: r["n"] for r in ops.split_tokens(lines).groupBy("line_id").count()
              .withColumnRenamed("count", "n").collect()}
    assert tokens == {0: 6, 1: 2, 2: 2}


def test_symbols_are_code_points(spark):
    lines = _lines(spark, ["a\U0001F600", "é"])
    got = [(r["line_id"], r["symbol"]) for r in ops.split_symbols(lines).orderBy("line_id", "pos").collect()]
    assert got == [(0, "a"), (0, "\U0001F600"), (1, "e"), (1, "́")]


def test_duplicate_lines_all_count(spark):
    lines = _lines(spark, ["same tion", "same tion"])
    assert ops.search_lines(lines, "tion").count() == 2
    assert ops.word_frequencies(lines).where("word = 'same'").first()["n"] == 2


def test_line_endings_in_documents(spark):
    files = spark.createDataFrame([(1, "a\r\nb\rc\n"), (2, "\n"), (3, ""), (4, "x\n\ny"), (5, "a\n\r")],
                                  "file_id long, body string")
    got = [tuple(r) for r in split_documents(files).orderBy("file_id", "line_no").collect()]
    assert got == [(1, 1, "a"), (1, 2, "b"), (1, 3, "c"), (2, 1, ""), (4, 1, "x"), (4, 2, ""), (4, 3, "y"),
                   (5, 1, "a"), (5, 2, "")]
    as_lines = split_lines(files.withColumnRenamed("body", "text"))
    assert as_lines.where("file_id = 1").count() == 3


def test_document_profile_matches_line_profile(spark):
    bodies = ["a\r\nb\rc\n", "\n", "", "Hello woérld\n\nfoo BAR\r\n", "tab\there \U0001F600"]
    files = spark.createDataFrame(list(enumerate(bodies)), "file_id long, body string")
    per_doc = {r["file_id"]: r.asDict() for r in ops.document_profile(files).collect()}
    lines = split_documents(files)
    per_lines = {r["file_id"]: r.asDict() for r in ops.corpus_profile(lines, by=("file_id",)).collect()}
    for fid in range(len(bodies)):
        want = per_lines.get(fid, {"file_id": fid, **dict.fromkeys(ops.PROFILE_COLUMNS, 0)})
        assert per_doc[fid] == want


def test_read_lines_round_trip(spark, scratch):
    path = os.path.join(scratch, "in.txt")
    with open(path, "w", newline="") as f:
        f.write("a\r\nb\rc\n")
    assert [r["line"] for r in read_lines(spark, path).collect()] == ["a", "b", "c"]


def test_top_words_ties_by_word(spark):
    lines = _lines(spark, ["b a c", "b a", "Z"])
    got = [tuple(r) for r in ops.top_words(lines, k=3).collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "Z", 1)]


def test_term_hit_counts_zero_and_other_modes(spark, scratch):
    folder = write_tables(
        spark, scratch, text_lines=text_rows(["Fact fact, station", "tion"]),
        search_terms=[(1, " tion ", "line", None), (2, "FACT", "token", None), (3, "zzz", "line", None),
                      (4, "x", "other", None), (5, "and the", "token", None)])
    got = {r["term_id"]: r["n"] for r in jobs.term_hit_counts(spark, folder).collect()}
    assert got == {1: 2, 2: 2, 3: 0, 4: None, 5: 0}


def test_symbol_frequencies_written_sorted(spark, scratch):
    folder = write_tables(spark, scratch, text_lines=text_rows(["b\ta", "", " é\U0001F600", '"']))
    out = os.path.join(scratch, "out")
    freq = jobs.symbol_frequencies(spark, folder, out)
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    written = "".join(open(os.path.join(out, p), encoding="utf-8").read() for p in parts)
    lines = written.split("\n")[:-1]
    keys = [l.rsplit("\t", 1)[0] for l in lines]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))
    assert {l.rsplit("\t", 1)[0]: int(l.rsplit("\t", 1)[1]) for l in lines} == {
        r["symbol"]: r["n"] for r in freq.collect()}
    assert "" in keys and "\t" in keys and " " in keys and '"' in keys
    back = {r["key"]: r["value"] for r in jobs.read_key_value_output(spark, folder).collect()}
    assert back == {r["symbol"]: r["n"] for r in freq.collect()}


def test_refuses_existing_output(spark, scratch):
    import pytest
    from pyspark.errors import AnalysisException

    folder = write_tables(spark, scratch, text_lines=text_rows(["a"]))
    out = os.path.join(scratch, "out")
    jobs.symbol_frequencies(spark, folder, out)
    with pytest.raises(AnalysisException):
        jobs.symbol_frequencies(spark, folder, out)


def test_token_search_written_with_trailing_tab(spark, scratch):
    folder = write_tables(spark, scratch, text_lines=text_rows(["Fact fact, artiFACT", "fact"]))
    out = os.path.join(scratch, "tokens")
    jobs.token_search(spark, folder, "fact", out)
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    written = "".join(open(os.path.join(out, p), encoding="utf-8").read() for p in parts)
    assert written == "Fact\t\nartiFACT\t\nfact\t\nfact,\t\n"


def test_plans_have_no_python_evaluation(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    for job in (jobs.text_profile, jobs.word_frequencies, jobs.file_profiles, jobs.term_hit_counts):
        plan = job(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_letter_frequencies_consistent(spark):
    lines = sample(spark)
    letters = {r["letter"]: r["n"] for r in ops.letter_frequencies(lines).collect()}
    symbols = {r["symbol"]: r["n"] for r in ops.symbol_frequencies(lines).collect()}
    assert letters == {k: v for k, v in symbols.items() if len(k) == 1 and k.isascii() and k.isalpha()}
    assert ops.filter_letters(ops.split_symbols(lines)).select(F.countDistinct("symbol")).first()[0] == 35


def test_text_profile_lists_hits_in_the_same_run(spark, scratch):
    folder = write_tables(spark, scratch, text_lines=text_rows(["a station", "b", " nation "]))
    out = os.path.join(scratch, "hits")
    profile = jobs.text_profile(spark, folder, " tion\t", out)
    assert profile.first()["n_lines"] == 3
    assert sorted(r["line"] for r in spark.read.parquet(out).collect()) == [" nation ", "a station"]


def test_lower_casing_is_per_character(spark):
    # A word-final capital sigma lowers to the ordinary sigma when each character is lowered alone.
    lines = _lines(spark, ["ΣΑΣ", "ΟΔΟΣ x", "İx"])
    assert sorted(r[0] for r in ops.distinct_matching_tokens(lines, "σασ").collect()) == ["ΣΑΣ"]
    assert ops.distinct_matching_tokens(lines, "σας").count() == 0
    assert [r[0] for r in ops.distinct_matching_tokens(lines, "ΟΔΟΣ").collect()] == ["ΟΔΟΣ"]
    assert [r[0] for r in ops.distinct_matching_tokens(lines, "i̇x").collect()] == ["İx"]
