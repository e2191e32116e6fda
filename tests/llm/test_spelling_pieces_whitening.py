"""Spelling variants, SentencePiece encoding and whitening against brute force and the library that defines the
pieces. All texts and vectors are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from fieldwork.llm import pieces, spelling, whitening

DOCS = "doc_id long, text string, word string, ids string"
ODD = [None, "", " \n ", "one", "  two  spaces ", "x" * 3000, "Ünï cödé　ｗｉｄｅ 😀 text", "a▁mark ▁▁ inside", "\x00\x01tab\t",
       "中文" * 400, "same same " * 60, "end "]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], DOCS)


def _one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeéÿ") for _ in range(rng.randint(3, 6))) for _ in range(60)]
    for word in words[:40]:  # misspelt forms, and forms of these
        for _ in range(4):
            i = rng.randrange(len(word))
            words.append(word[:i] + rng.choice(["", "z", "q" + word[i]]) + word[i + 1:])
    texts = ODD + [" ".join(rng.choice([w, w.title()]) + rng.choice(["", ",", "1"]) for w in
                            rng.choices(words, [1 / (i % 60 + 1) ** 2 for i in range(len(words))], k=50))
                   for _ in range(80)]
    counts = Counter(w.encode().lower().decode() for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 3}
    near = {w: [o for o in counts if _one_edit(w, o)] for w in counts}
    form = {w: min(near[w], key=lambda o: (-counts[o], o)) for w in counts if near[w]}
    form = {w: o for w, o in form.items() if counts[o] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    assert max(len(near[w]) for w in counts) > 3 and any(o in form for o in form.values())
    got = spelling.spelling_variants(_docs(spark, texts), min_length=3, min_count=2, ratio=2).collect()
    assert len(got) == len(counts)
    assert {r["word"]: tuple(r)[1:] for r in got} == {
        w: (form.get(w), root(w), counts[w], len(near[w]), counts.get(form.get(w))) for w in counts}


def test_neighbourhoods_hold_every_edge_once(spark):
    codes = [a + b + c for a in ["", *spelling.SYMBOLS] for b in "017" for c in "07"]
    rows = spark.createDataFrame([(c,) for c in codes], "code string").select(
        "code", F.explode(spelling.neighbourhood(F.col("code"))).alias("other")).collect()
    listed = Counter(frozenset(r) for r in rows if r["code"] != r["other"])
    assert set(listed.values()) == {1}
    assert {frozenset((a, b)) for a in codes for b in codes if a != b and _one_edit(a, b)} <= set(listed)
    assert all(len(pair) == 2 and _one_edit(*pair) for pair in listed)


def test_pieces_match_the_library(spark):
    rng = random.Random(4)
    texts = ODD + ["".join(rng.choice("ab the ing é 😀中▁\n\t.") for _ in range(rng.randint(1, 80))) for _ in range(200)]
    library = SentencePieceProcessor(model_file=pieces.default_model())
    encoded = pieces.encode_documents(_docs(spark, texts))
    got = {r["doc_id"]: r for r in encoded.collect()}
    spelt = {r["doc_id"]: r["text"] for r in pieces.decode_documents(encoded).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert got[i]["ids"] == ids and spelt[i] == library.decode(ids)
        data = (text or "").encode()
        want = [(p.begin, p.end) for p in library.encode((text or "").encode(), return_type="proto").pieces]
        assert list(zip(got[i]["starts"], got[i]["ends"])) == want
        assert b"".join(data[a:b] for a, b in want) == data  # the spans cover the text without gaps


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nmt_nfkc_cf", "nfkc"])
@pytest.mark.parametrize("tidy", [False, True])
def test_character_map_matches_the_library(rule, tidy):
    library = SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=tidy, remove_extra_whitespaces=tidy,
                                      escape_whitespaces=tidy)
    normalise = pieces.Normaliser(library.serialized_model_proto())
    rng = random.Random(5)
    texts = [t or "" for t in ODD] + ["  ＡＢ ｶﾞ  ½  ﬁne　é ", "ﷺ", "   "] + [
        "".join(rng.choice("ａb  ½ｶﾞﾞé́①㌔ﬁ​😀") for _ in range(30)) for _ in range(100)]
    for text in texts:
        want, at = library.normalize(text, with_offsets=True)
        got, source = normalise(text)
        assert got == want
        ends = np.cumsum([0] + [len(c.encode()) for c in got])
        assert [len(text.encode()[:b].decode()) for b in source[ends].tolist()] == list(at)


def _vectors(spark, rows):
    return spark.createDataFrame([(i, v, "clash", 0.5) for i, v in rows],
                                 "vec_id long, embedding array<float>, x string, weight double")


@pytest.mark.parametrize("by_count", [False, True])
def test_whitening_matches_brute_force(spark, by_count):
    rng = np.random.default_rng(6)
    data = (rng.normal(size=(120, 6)) @ rng.normal(size=(6, 6))).round(2).tolist()
    data += [data[0]] * 90 + data[5:9]  # one very common vector and some repeated ones
    odd = [(900, None), (901, [1.0, None] + [0.0] * 4), (902, [float("nan")] * 6), (903, [float("inf")] + [0.0] * 5),
           (None, data[3]), (7, data[4]), (904, []), (905, [1.0, 2.0]), (906, [3.0, 2.5]), (907, [1.0])]
    got = whitening.whiten(_vectors(spark, [*enumerate(data), *odd]), 3, by_count=by_count).collect()

    x = np.floor(256 * np.array([*data, data[3], data[4]], np.float32).astype(float)).astype(int)
    distinct, counts = np.unique(x, axis=0, return_counts=True)
    weights = counts if by_count else np.ones(len(distinct), int)
    n, sums = weights.sum(), weights @ distinct
    centred = distinct - sums / n
    values, axes = np.linalg.eigh((centred * weights[:, None]).T @ centred / n)
    want = (x - sums / n) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    main = [r for r in got if r["vec_id"] not in (905, 906)]
    assert len(main) == 3 * len(x) and {r["n"] for r in main} == {n}
    scores = {(r["vec_id"], r["component"], round(abs(r["whitened"]), 6)) for r in main}
    assert scores == {(i, k + 1, round(abs(want[row, k]), 6)) for row, i in enumerate([*range(len(data)), None, 7])
                      for k in range(3)}
    assert {(r["vec_id"], int(r["deviation"])) for r in main} == {
        (i, int(((n * x[row] - sums) ** 2).sum())) for row, i in enumerate([*range(len(data)), None, 7])}
    assert all(abs(r["explained"] - values[::-1][r["component"] - 1] / values.sum()) < 1e-9 for r in main)
    assert all(r["identity_error"] < 1e-9 for r in got)
    # Vectors of two entries are fitted apart and lie on one line; a single vector has no variance.
    assert sorted((r["vec_id"], r["component"], round(abs(r["whitened"]), 9)) for r in got
                  if r["vec_id"] in (905, 906, 907)) == [(905, 1, 1.0), (906, 1, 1.0)]


def test_large_entries_are_summed_exactly(spark):
    got = whitening.whiten(_vectors(spark, [(1, [2.0 ** 40, 0.0]), (2, [-2.0 ** 40, 1.0]), (3, [0.0, 1.0])]), 1).collect()
    assert {r["vec_id"]: int(r["deviation"]) for r in got} == {
        i: (3 * a) ** 2 + (3 * b - 512) ** 2 for i, a, b in ((1, 2 ** 48, 0), (2, -2 ** 48, 256), (3, 0, 256))}


def test_empty_tables(spark):
    docs, vectors = _docs(spark, []), _vectors(spark, [])
    assert spelling.spelling_variants(docs).collect() == []
    assert pieces.decode_documents(pieces.encode_documents(docs)).collect() == []
    assert whitening.whiten(vectors).collect() == []
