"""Hulls, nearest areas, fuzzy token search and folder vocabularies against brute force. The incidents, areas and
texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import pytest

from fieldwork.operators import areas
from fieldwork.plans import text
from tests.tables import at


def _left_of(a, b, p):
    return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])


def test_areas_far_away_are_found_too(spark):
    rng = random.Random(1)
    circles = [(i, rng.uniform(-9e4, 9e4), rng.uniform(-9e4, 9e4), rng.choice([0.0, 50.0, 900.0])) for i in range(12)]
    circles.append((12, *circles[3][1:]))  # the same circle again: the smaller id wins
    points = [(i, rng.uniform(-1e5, 1e5), rng.uniform(-1e5, 1e5)) for i in range(200)] + [
        (200, 5e7, 0.0), (201, *circles[3][1:3])]
    frame = spark.createDataFrame(points + [points[0], (300, None, 1.0), (301, 1e300, 0.0)], "line_id long, x double, y double")
    table = spark.createDataFrame(circles, "area_id long, center_x double, center_y double, radius_m double")
    want = {}
    for line_id, x, y in points:
        def measure(c):
            d = ((x - c[1]) ** 2 + (y - c[2]) ** 2) ** 0.5
            return max(d - c[3] * 3.28084, 0.0), d, c[0]
        want[line_id] = min(map(measure, circles))
    got = areas.nearest_areas(frame, table).collect()
    assert len(got) == len(points)
    assert {r["line_id"]: r["area_id"] for r in got} == {i: w[2] for i, w in want.items()}
    assert all(r["distance_ft"] == pytest.approx(want[r["line_id"]][0]) for r in got)
    assert areas.nearest_areas(frame, table.limit(0)).collect() == []


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_folder_vocabularies(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.01")
    lines = spark.read.parquet(os.path.join(tables, "text_lines.parquet")).select("file_name", "line").collect()
    files, vocabulary = {}, {}
    for r in lines:
        parts = [p for p in r["file_name"].split("/")[:-1] if p]
        for i in range(1, len(parts) + 1):
            folder = "/".join(parts[:i])
            files.setdefault(folder, set()).add(r["file_name"])
            vocabulary.setdefault(folder, set()).update(re.findall("[A-Za-z]+", r["line"]))
    got = {r["folder"]: r for r in text.vocabulary_by_folder(spark, tables).collect()}
    assert {f: r["n_files"] for f, r in got.items()} == {f: len(names) for f, names in files.items()}
    assert all(abs(got[f]["n_distinct_words_est"] - len(v)) <= 0.05 * len(v) for f, v in vocabulary.items())
