"""Sketches, clustering and classification checked against brute force or held-out accuracy."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest

from fieldwork.operators.clustering import kmeans, proximity_clusters
from fieldwork.plans import analytics, text


def brute_kmeans(points, k=8, rounds=100):
    firsts = []
    for _, x, y in sorted(points):
        if (x, y) not in firsts:
            firsts.append((x, y))
        if len(firsts) == k:
            break
    centres = np.array(firsts)
    pos = np.array([(x, y) for _, x, y in sorted(points)])
    previous = None
    for _ in range(rounds):
        d = np.sqrt(((pos[:, None, :] - centres[None, :, :]) ** 2).sum(-1))
        assign = d.argmin(1)
        if previous is not None and (assign == previous).all():
            break
        moved = centres.copy()
        for i in range(len(centres)):
            if (assign == i).any():
                moved[i] = pos[assign == i].mean(0)
        previous, centres = assign, moved
    return [(i, centres[i, 0], centres[i, 1], int((assign == i).sum())) for i in range(len(centres))]


def brute_chains(points, link):
    parent = {p[0]: p[0] for p in points}

    def find(u):
        while parent[u] != u:
            parent[u] = parent[parent[u]]
            u = parent[u]
        return u

    for i, (a, ax, ay) in enumerate(points):
        for b, bx, by in points[i + 1:]:
            if math.sqrt((ax - bx) ** 2 + (ay - by) ** 2) <= link:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    roots = {p[0]: find(p[0]) for p in points}
    size = Counter(roots.values())
    return {lid: (r, size[r]) for lid, r in roots.items()}


def test_kmeans_matches_brute_force(spark, data_root):
    points = analytics._assault_points(spark, os.path.join(data_root, "sf0.01"))
    got = sorted(tuple(r) for r in kmeans(points).collect())
    want = brute_kmeans([tuple(r) for r in points.collect()])
    assert [g[0] for g in got] == [w[0] for w in want]
    for g, w in zip(got, want):
        assert g[1] == pytest.approx(w[1], rel=1e-12) and g[2] == pytest.approx(w[2], rel=1e-12)
        assert g[3] == w[3]


def test_kmeans_with_few_positions(spark):
    pts = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 10.0, 0.0)], "line_id long, x double, y double")
    assert sorted(tuple(r) for r in kmeans(pts).collect()) == [(0, 0.0, 0.0, 2), (1, 10.0, 0.0, 1)]


def test_chains_match_brute_force(spark, data_root):
    points = analytics._assault_points(spark, os.path.join(data_root, "sf0.01"))
    got = {r["line_id"]: (r["cluster_id"], r["cluster_size"]) for r in proximity_clusters(points, 25.0).collect()}
    assert got == brute_chains([tuple(r) for r in points.collect()], 25.0)


def test_chains_link_across_cells(spark):
    # A chain along x with 24 ft steps crosses many cells; a point 25.5 ft away stays alone.
    rows = [(i + 1, 1000.0 + 24.0 * i, 500.0) for i in range(30)]
    rows += [(100, 1000.0 + 24.0 * 29 + 25.5, 500.0), (101, 0.0, 0.0), (102, 0.0, 0.0), (103, 17.0, 18.0)]
    pts = spark.createDataFrame(rows, "line_id long, x double, y double")
    got = {r["line_id"]: (r["cluster_id"], r["cluster_size"]) for r in proximity_clusters(pts, 25.0).collect()}
    assert got == brute_chains(rows, 25.0)


def test_approx_distinct_within_tolerance(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    est = analytics.approx_distinct_words(spark, data_dir).first()[0]
    exact = text.text_profile(spark, data_dir).first()["n_distinct_words"]
    assert abs(est - exact) <= 0.05 * exact


def test_approx_top_words_guarantees(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {r["word"]: r["n_est"] for r in analytics.approx_top_words(spark, data_dir).collect()}
    freq = {r["word"]: r["n"] for r in text.word_frequencies(spark, data_dir).collect()}
    total = sum(freq.values())
    assert {w for w, n in freq.items() if n >= 0.01 * total} <= set(got)
    assert not {w for w, n in freq.items() if n < 0.005 * total} & set(got)
    assert all(abs(got[w] - freq[w]) <= 0.0025 * total for w in got)


def test_classifier_held_out_accuracy(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.1")
    rows = analytics.file_genre_classifier(spark, data_dir, os.path.join(scratch, "model"),
                                           os.path.join(scratch, "predictions")).collect()
    assert rows and all(r["file_id"] % 5 == 0 for r in rows)
    assert sum(r["genre"] == r["predicted_genre"] for r in rows) >= 0.85 * len(rows)
    unlabelled = spark.read.parquet(os.path.join(scratch, "predictions"))
    assert unlabelled.where("predicted_genre IS NULL").count() == 0
    assert os.path.isdir(os.path.join(scratch, "model"))


def test_chains_without_broadcast_agree(spark, data_root):
    points = analytics._assault_points(spark, os.path.join(data_root, "sf0.01"))
    a = sorted(map(tuple, proximity_clusters(points, 25.0).collect()))
    b = sorted(map(tuple, proximity_clusters(points, 25.0, max_broadcast_cells=0).collect()))
    assert a == b


def test_long_chain_whose_ids_fall_towards_its_end_is_one_cluster(spark):
    points = spark.createDataFrame([(1000 - i, 24.0 * i, 0.0) for i in range(260)], "line_id long, x double, y double")
    rows = proximity_clusters(points).collect()
    assert {(r["cluster_id"], r["cluster_size"]) for r in rows} == {(741, 260)}
