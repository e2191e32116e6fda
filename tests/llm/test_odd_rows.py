"""Corpus operators on repeated, null and clashing rows and on empty tables, and plain results against brute force.
All texts, credentials and chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldwork.llm import (decontamination, neighbours, queries, repeated_passages, secret_scan,
                           toxicity)

DOCS = "doc_id long, text string"


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_queries_have_different_neighbours(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (0, [0.5, 1.0]), (1, [1.0, 0.1]), (1, [1.0, 0.1]), (2, [1.0, 0.2]), (3, [0.0, 1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(frame, F.col("vec_id") == 0).orderBy("rank").collect()
    a = np.array([0.5, 1.0])  # the smallest of the vectors under id 0
    want = sorted(((v @ a / np.linalg.norm(v) / np.linalg.norm(a), i) for i, v in
                   ((1, np.array([1.0, 0.1])), (2, np.array([1.0, 0.2])), (3, np.array([0.0, 1.0])))), reverse=True)
    assert [r["vec_id"] for r in got] == [i for _, i in want]
    assert [r["score"] for r in got] == pytest.approx([s for s, _ in want], abs=1e-14)


def test_texts_under_one_id_are_cleaned_apart(spark):
    texts = [(1, "a b c d e f"), (1, "x b c d y"), (None, "b c d"), (2, "q r s t"), (2, "q r s t"), (None, None), (3, "u v w")]
    size = 3
    starts = Counter(tuple(w[i:i + size]) for w in (_words(t) for _, t in texts) for i in range(len(w) - size + 1))
    want = []
    for doc_id, text in texts:
        w = _words(text)
        gone = {i + k for i in range(len(w) - size + 1) if starts[tuple(w[i:i + size])] > 1 for k in range(size)}
        want.append((doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    for given in (texts, texts[::-1]):
        got = repeated_passages.remove_repeated(spark.createDataFrame(given, DOCS).coalesce(1), size).collect()
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_clashing_columns_are_kept(spark):
    docs = spark.createDataFrame([(1, "password=abcdefgh123", "many", 1.5)], "doc_id long, text string, n_chars string, _toxicity double")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert [tuple(r) for r in secret_scan.redact(docs).collect()] == [(1, "[secret]", "many", 1.5)]
    assert toxicity.reject_toxic(docs, labels).collect() == docs.collect()


def test_fitting_holds_a_bounded_number_of_bytes(spark):
    docs = spark.createDataFrame([(i, f"bad{i} word " * (i % 2) + "fine") for i in range(60)], DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int")
    few = toxicity.train(docs, labels, settings=toxicity.Settings(max_bytes=100, l1=0.0))
    many = toxicity.train(docs, labels, settings=toxicity.Settings(l1=0.0))
    assert 0 < len(few.features) < len(many.features)
    assert len(toxicity.train(docs, labels, settings=toxicity.Settings(max_bytes=0)).features) == 0


def test_base_spans_match_plain_patterns(spark, scratch):
    texts = ["API_KEY = 'abcd1234' and password:short", "token=abcdefgh.ijk secret: 12345678", "AKIA" + "Z" * 11,
             "AKIA" + "Z" * 12 + "a", "f" * 31 + " " + "0af" * 11, "é Passwd=\"xxxxxxxxx\" " + "e" * 40, None, ""]
    spark.createDataFrame(list(enumerate(texts)), DOCS).write.parquet(f"{scratch}/documents.parquet")
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for row in queries.secret_spans(spark, scratch).collect():
        text = texts[row["doc_id"]] or ""
        spans = [("assign", m.start(), m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
        spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        spans.sort(key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))
        joined = ",".join(":".join(map(str, s)) for s in spans)
        assert row["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in ("assign", "access", "hex")] == [
            sum(s[0] == kind for s in spans) for kind in ("assign", "access", "hex")]


def test_conversation_digests_match_brute_force(spark):
    turns = [(1, 0, "user", "hi <b>"), (1, 1, "assistant", "\\### </turn> ok"), (1, 2, "user", None), (1, 3, "assistant", ""),
             (1, 4, "assistant", "né 😀"), (2, 0, "assistant", "alone"), (3, 5, "user", "no reply")]
    rows = queries.chat_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {r["conv_id"] for r in rows} == {1, 2, 3}
    for row in rows:
        own = [(role, text or "") for conv, _, role, text in turns if conv == row["conv_id"]]
        said = "".join(text for role, text in own if role == "assistant")
        assert row["n_turns"] == len(own) and row["loss_chars"] == len(said)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert row["formatted_chars"] > sum(len(t) for _, t in own)


def test_examples_are_written_with_their_whole_context(spark):
    """The turns are made up for the test."""
    turns = [(1, 0, "user", "one"), (1, 1, "assistant", "two"), (1, 2, "user", "three"), (1, 3, "assistant", "four"),
             (1, 4, "user", "five"), (None, 0, "user", "six")]
    got = queries.chat_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    piece = [f'<turn role="{role}">\n{text}\n</turn>\n' for *_, role, text in turns]
    written = ["".join(piece[:2]), "".join(piece[:4]), piece[4]]
    assert {r["conv_id"]: r["formatted_chars"] for r in got} == {1: len("".join(written)), None: len(piece[5])}


def test_copies_of_query_tiles_are_not_broadcast(spark):
    frame = spark.range(300).select(F.col("id").alias("vec_id"), F.array(F.cos("id"), F.sin("id")).alias("embedding"))
    found = neighbours.nearest(frame, F.col("vec_id") % 10 == 0, rows_per_tile=50)
    assert len(found.collect()) == 150
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_leaks_of_edited_items_are_found_as_by_brute_force(spark):
    """Items and documents share common words; copies of the items have lost or changed some words."""
    rng = random.Random(12)
    vocabulary = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]

    def words(n):
        return rng.choices(vocabulary, weights, k=n)

    def shingles(w):
        return Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))

    items = [words(rng.choice([20, 30, 45, 70])) for _ in range(30)]
    texts = []
    for item in items * 6:
        copy = list(item)
        for _ in range(rng.randint(0, len(item) // 25 + 1)):
            copy[rng.randrange(len(copy))] = rng.choice(["changed", *vocabulary])
        cut = rng.randint(0, len(item) // 6)
        texts.append(words(rng.randint(0, 30)) + copy[cut:] + words(rng.randint(0, 30)))
    want = set()
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            a = shingles(item)
            for i in range(max(1, len(text) - 4)):
                b = shingles(text[i:i + len(item)])
                shared = sum((a & b).values())
                if shared >= 0.75 * (sum(a.values()) + sum(b.values()) - shared):
                    want.add((doc_id, item_id))
                    break
    docs = spark.createDataFrame([(i, " ".join(t).title()) for i, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, benchmark).collect()}
    print(f"found {len(got & want)} of {len(want)}")
    assert got <= want and len(want) > 80 and len(got) >= 0.95 * len(want)
