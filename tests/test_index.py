"""The stored word index: single words are read alone, and ranking needs the index only. Texts are made up for the
tests."""

from __future__ import annotations

import math
import os
import random
import re

import pytest

from fieldwork.operators import index, ranking
from fieldwork.plans import text
from tests.tables import at, text_rows, write_tables


def test_looking_up_a_word_reads_its_folder_only(spark, scratch):
    lines = ["The cat, the dog", "", "cat's cat", "Dog the"]
    tables = write_tables(spark, os.path.join(scratch, "tables"),
                          text_lines=text_rows(lines) + [(9, "g/x.txt", 7, "cat", at(9)), (10, "g/x.txt", 7, "cat", at(9))])
    folder = os.path.join(scratch, "index")
    text.word_index(spark, tables, folder)
    found = index.look_up(spark, folder, ["cat", "missing"])
    assert sorted(tuple(r) for r in found.select("word", "file_name", "n", "line_nos").collect()) == [
        ("cat", "f.txt", 3, [1, 3]), ("cat", "g/x.txt", 2, [7])]
    plan = found._jdf.queryExecution().executedPlan().toString()
    filters = re.search(r"PartitionFilters: \[([^\]]*)\]", plan)[1]
    assert "bucket" in filters and "xxhash64" not in filters  # the folders are known before any file is opened
    assert "In(word, [cat,missing])" in plan


def test_laws_of_the_index(spark, data_root):
    """Occurrences add up to the words of the profile, and no word lists more lines than occurrences."""
    tables = os.path.join(data_root, "sf0.001")
    postings = text.word_index(spark, tables)
    profile = text.text_profile(spark, tables).first()
    assert postings.groupBy().sum("n").first()[0] == profile["n_words"]
    assert postings.select("word").distinct().count() == profile["n_distinct_words"]
    assert postings.where("n < size(line_nos)").count() == 0


@pytest.mark.parametrize("limit", [ranking.MAX_BROADCAST_WORDS, 0])
def test_ranking_matches_brute_force(spark, scratch, monkeypatch, limit):
    """Once with the query words sent to every task, once matched by a shuffled join."""
    monkeypatch.setattr(ranking, "MAX_BROADCAST_WORDS", limit)
    rng = random.Random(8)
    bodies = ["", "Apple apple APPLE pear", "pear", "pear"] + [
        " ".join(rng.choices(["apple", "Pear", "fig", "42", "kiwi's", "K"], [1, 9, 3, 2, 2, 1], k=rng.randint(0, 60)))
        for _ in range(40)]
    terms = ["pear Apple", "PEAR", "fig fig", "none", "", " s ", "k"]
    files = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "file_id long, body string")
    requests = spark.createDataFrame([(i, t) for i, t in enumerate(terms)], "term_id long, term string")
    path = os.path.join(scratch, "index")
    ranking.write_file_index(files, path)
    got = [tuple(r) for r in ranking.best_files(spark, path, requests, 5).orderBy("term_id", "rank").collect()]

    split = [[w.lower() for w in re.findall("[A-Za-z]+", b)] for b in bodies]
    mean = sum(map(len, split)) / len(split)
    want = []
    for term_id, term in enumerate(terms):
        query = {w.lower() for w in re.findall("[A-Za-z]+", term)}
        scores = []
        for file_id, body in enumerate(split):
            if query & set(body):
                score = 0.0
                for w in query & set(body):
                    df, tf = sum(w in b for b in split), body.count(w)
                    score += math.log(1 + (len(split) - df + 0.5) / (df + 0.5)) * tf * 2.2 / (
                        tf + 1.2 * (0.25 + 0.75 * len(body) / mean))
                scores.append((-round(score, 6), file_id))
        want += [(term_id, rank, file_id, -score) for rank, (score, file_id) in enumerate(sorted(scores)[:5], 1)]
    assert [r[:3] for r in got] == [w[:3] for w in want]
    assert [r[3] for r in got] == pytest.approx([w[3] for w in want], abs=2e-6)
