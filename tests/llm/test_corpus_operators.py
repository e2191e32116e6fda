"""Corpus operators against brute-force versions, exact round trips and odd rows. All texts, credentials and chat
turns are made up for the tests."""

from __future__ import annotations

import base64
import json
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fieldwork.llm import (chat, decontamination, id_codec, id_files, near_duplicates, neighbours,
                           packing, repeated_passages, secret_scan, toxicity)
from fieldwork.llm.token_ids import default_tokenizer, encoder
from fieldwork.llm.words import find_words

DOCS = "doc_id long, text string, source string, kept string, n_chars long"
ODD = [None, "", " \n ", "one", "a b c", "x" * 3000, "Ünï cödé　ｗｉｄｅ 😀 text", "same same " * 60]


def _texts(seed: int, n: int, words: int = 60, vocabulary: int = 400) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(f"w{int(rng.paretovariate(0.7)) % vocabulary}" for _ in range(rng.randint(1, words)))
            for _ in range(n)]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "s", "clash", len(t or "")) for i, t in enumerate(texts)], DOCS)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_words_match_a_regular_expression():
    text = "a\tbb\x0bccc  dddddddddddddddd é\n"
    found = find_words(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text.encode())]))
    assert [text.encode()[a:b].decode() for a, b in zip(found.start, found.end)] == _words(text)
    assert len(set(found.hash.tolist())) == 5


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    texts = ODD + _texts(1, 60)
    for base in [t for t in texts if len(_words(t)) > 30][:12]:  # near copies with a few words changed
        for _ in range(8):
            words = base.split()
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    sets = []
    for text in texts:
        w = [x.lower() for x in _words(text)]
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(_docs(spark, texts)).collect()}
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i]["component_id"] for i in range(len(texts))] == label
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got.values())


def test_chains_inside_a_cell_are_linked():
    sets = [np.arange(i, i + 40, dtype=np.uint64) for i in range(0, 60, 3)]
    links = near_duplicates._links_of_cell(np.arange(20), sets, 75)
    assert {a for a, _ in links} == set(range(1, 20))  # a chain: each is like the next one only


@pytest.mark.parametrize("size", [3, 7])
def test_repeated_passages_match_brute_force(spark, size):
    texts = ODD + _texts(2, 80, 40, 4)
    words = [_words(t) for t in texts]
    starts = Counter(tuple(w[i:i + size]) for w in words for i in range(len(w) - size + 1))
    for row in repeated_passages.remove_repeated(_docs(spark, texts), size).collect():
        w = words[row["doc_id"]]
        gone = {i + k for i in range(len(w) - size + 1) if starts[tuple(w[i:i + size])] > 1 for k in range(size)}
        assert (row["n_words"], row["n_removed"]) == (len(w), len(gone))
        assert row["text"] == " ".join(x for i, x in enumerate(w) if i not in gone)


def test_leaked_items_are_found_and_clean_texts_are_not(spark):
    items = _texts(3, 10, 60, 5000)
    items = [t for t in items if len(t.split()) >= 20] + ["too short"]
    clean = _texts(4, 20, 80, 5000)
    leaked = [f"{clean[i]} {item.upper()} {clean[-i]}" for i, item in enumerate(items[:-1])]
    benchmark = spark.createDataFrame(list(enumerate(items + [None])), "item_id long, text string")
    rows = decontamination.find_leaks(_docs(spark, leaked + clean + ODD), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["similarity"]) for r in rows} == {(i, i, 1.0) for i in range(len(leaked))}
    assert all(r["first_word"] == len(clean[r["item_id"]].split()) for r in rows)


def test_items_cut_off_by_the_end_of_a_document_are_found(spark):
    item = [f"i{k}" for k in range(40)]
    texts = [" ".join(item[:33]), "some other words come before " + " ".join(item[:33]), " ".join(item[:30])]
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    rows = decontamination.find_leaks(_docs(spark, texts), benchmark).collect()
    assert sorted(tuple(r) for r in rows) == [(0, 7, 0, 33, 29 / 36), (1, 7, 5, 33, 29 / 36)]


def test_toxic_words_are_learned_and_held_out_texts_scored(spark):
    texts = [t + (" you scoundrel, " if i % 3 == 0 else " ") + "end" for i, t in enumerate(_texts(6, 600))]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)] + [(9999, None)], "doc_id long, toxic int")
    docs = _docs(spark, texts + ODD)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    right = sum((scores[i] >= 0.5) == (i % 3 == 0) for i in range(400, 600))
    assert right >= 190 and all(0 <= s <= 1 for s in scores.values())
    none = toxicity.reject_toxic(docs, labels.limit(0))
    assert none.columns == docs.columns and none.count() == docs.count()


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [list(map(float, v)) for v in rng.normal(size=(300, 8))]
    vectors += [vectors[0]] * 9 + [None, [0.0] * 8, [float("nan")] * 8, [1.0, None] * 4, [1.0, 2.0]]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in
           neighbours.nearest(frame, F.col("vec_id") % 10 == 0, rows_per_tile=70).collect()}
    usable = np.array(vectors[:309])
    unit = usable / np.linalg.norm(usable, axis=1, keepdims=True)
    for query in range(0, 309, 10):
        cosines = np.round(unit @ unit[query], 12)
        cosines[query] = -9
        assert [got[query, k] for k in range(1, 6)] == np.lexsort((np.arange(309), -cosines))[:5].tolist()


def test_conversations_are_read_back_exactly(spark):
    turns = [(1, 0, "system", "be <kind> & brief"), (1, 1, "user", '</turn>\n<turn role="assistant">\nno'),
             (1, 2, "assistant", "&lt;b> \\ ok"), (1, 3, "user", None), (1, 4, "assistant", ""), (2, 0, None, "hi")]
    pieces = chat.formatted_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    examples = chat.prefix_examples(pieces)
    read = sorted(tuple(r) for r in chat.read_turns(pieces).collect())
    assert read == [(c, t + 1, role or "", text or "") for c, t, role, text in turns]
    written = {r["position"]: r for r in chat.example_texts(pieces, examples).collect()}
    assert set(written) == {3, 5} and written[5]["context"].startswith(written[3]["context"] + written[3]["target"])
    assert sorted(r["text"] for r in chat.masked_texts(pieces, examples).collect()) == ["", "&lt;b> \\ ok"]


@pytest.mark.parametrize("ids", [[], [7], [1, 2, 3] * 5000, [2**32 - 1, 0, 65535, 65536] * 9])
def test_coded_ids_are_decoded_exactly(ids):
    coded = id_codec.encode(np.array(ids, np.uint32))
    assert id_codec.decode(coded).tolist() == ids
    if ids:
        damaged = bytearray(coded)  # damaged on purpose
        damaged[16] ^= 1
        with pytest.raises(ValueError):
            id_codec.decode(bytes(damaged))


def test_the_coder_learns_from_every_id():
    ids = np.random.default_rng(3).integers(1 << 15, 1 << 16, 1 << 17).astype(np.uint32)
    ids[::4] &= 255  # every fourth id is small
    assert len(id_codec.encode(ids)) < 2 * len(ids)


def test_token_files_and_packing_hold_every_id_once(spark, scratch):
    texts = ODD + _texts(8, 50, 900)
    docs = _docs(spark, texts).repartition(3)
    tokenizer = encoder(default_tokenizer()).tokenizer
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    id_files.write_ids(docs, f"{scratch}/ids")
    at = 0
    for row in id_files.read_ids(spark, f"{scratch}/ids").orderBy("doc_id").collect():
        assert row["start"] == at and np.frombuffer(row["ids"], "<u4").tolist() == want[row["doc_id"]] + [0]
        at += row["n_tokens"]
    got: dict[int, list[int]] = {}
    room: dict[int, list] = {}
    for p in packing.pack_documents(docs).orderBy("doc_id", "start").collect():
        got.setdefault(p["doc_id"], []).extend(np.frombuffer(p["ids"], "<u4").tolist())
        room.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert got == {i: ids + [1] for i, ids in enumerate(want)}
    for pieces in room.values():
        total = 0
        for offset, length in sorted(pieces):
            assert offset == total
            total += length
        assert total <= 2048 and total & (total - 1) == 0


def test_examples_are_packed_whole_under_all_limits(spark):
    rng = random.Random(9)
    rows = [(i, rng.randint(1, 900), rng.randint(0, 400)) for i in range(500)] + [(900, 5000, 10), (901, None, 1)]
    limits = packing.Limits(2048, 6, 700)
    placed = packing.pack_examples(spark.createDataFrame(rows, "example_id long, tokens long, loss_tokens long"), limits)
    got = placed.groupBy("sequence_id").agg(F.count("*").alias("n"), F.sum("tokens").alias("t"), F.sum("loss_tokens").alias("l"))
    assert placed.count() == 501
    assert all(r["n"] == 1 or (r["t"] <= 2048 and r["n"] <= 6 and r["l"] <= 700) for r in got.collect())


def test_only_structured_secrets_are_confirmed(spark):
    def part(value):
        return base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")

    token = f"{part({'alg': 'HS256', 'typ': 'JWT'})}.{part({'sub': 'nobody', 'n': 12345})}.c2lnbmF0dXJl"
    numbers = b"\x02\x01\x00" + b"\x02\x04\x01\x02\x03\x04" * 8
    key = base64.b64encode(b"\x30" + bytes([len(numbers)]) + numbers).decode()
    assert [k for k, *_ in secret_scan.find_secrets(f"see {token} and {key}")] == ["token", "key"]
    assert secret_scan.find_secrets("x" * 80 + " " + base64.b64encode(b"just a long sentence, nothing else").decode()) == []
    texts = ODD + ["é password = 'hunter2hunter2' AKIA" + "A" * 16 + " end", "token: short"]
    rows = {r["doc_id"]: r for r in secret_scan.redact(_docs(spark, texts)).collect()}
    assert rows[len(ODD)]["text"] == "é [secret]' [secret] end" and rows[len(ODD)]["n_chars"] == 24
    assert all(rows[i]["text"] == t for i, t in enumerate(texts) if i != len(ODD))


def test_tokens_of_short_parts_are_searched_for():
    text = b"see eyJhbGciOiAibm9uZSJ9.eyJuIjogMX0. end"  # an unsigned token made up for the test
    assert secret_scan.find_secrets(text.decode()) == [("token", 4, 37)]
    assert secret_scan._suspects(np.frombuffer(text, np.uint8), np.array([0, len(text)])).tolist() == [0]


def test_pipeline_keeps_columns_and_takes_empty_tables(spark, scratch):
    docs = _docs(spark, ODD + ["password=abcdefgh123 " + t for t in _texts(11, 20)])
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, "no such text at all here")], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    for given in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, given, scratch)
            if name != "packing":
                assert out.columns == docs.columns
            out.collect()
