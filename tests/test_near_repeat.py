"""Near repeats against a comparison of all pairs. The incidents are made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random

from fieldwork.functions.geo import FEET_PER_METRE
from fieldwork.operators.near_repeat import near_repeats

SCHEMA = "line_id long, x double, y double, occurred timestamp_ntz"
RINGS = (100, 200, 350)


def test_near_repeats_match_all_pairs(spark):
    rng = random.Random(2)
    start = dt.datetime(2014, 1, 1)
    rows = [(rng.uniform(-2000, 2000), rng.uniform(-2000, 2000), start + dt.timedelta(seconds=rng.randrange(10 ** 7)))
            for _ in range(400)]
    rows += [rows[0]] * 3 + [(0.0, 0.0, start), (350 * FEET_PER_METRE, 0.0, start),  # on the boundary of a ring
                             (0.0, 0.0, start + dt.timedelta(days=7)), (0.0, 0.0, start + dt.timedelta(days=56))]
    want = {(ring, week): 0 for ring in RINGS for week in range(8)}
    for i, (x1, y1, t1) in enumerate(rows):
        for x2, y2, t2 in rows[:i]:
            ring = next((r for r in RINGS if math.sqrt((x1 - x2) ** 2 + (y1 - y2) ** 2) <= r * FEET_PER_METRE), None)
            week = abs(t1 - t2) // dt.timedelta(days=7)
            if ring and week < 8:
                want[ring, week] += 1
    numbered = [(i, *row) for i, row in enumerate(rows)]
    odd = [numbered[0], (900, None, 1.0, start), (901, 1.0, 1.0, None)]  # delivered again; without place; without time
    got = near_repeats(spark.createDataFrame(numbered + odd, SCHEMA)).collect()
    assert {(r["ring_m"], r["week"]): r["n_pairs"] for r in got} == want
    total = sum(want.values())
    for r in got:
        ring, week = (sum(n for key, n in want.items() if key[i] == r[i]) for i in (0, 1))
        assert math.isclose(r["expected"], ring * week / total)


def test_without_pairs_nothing_is_expected(spark):
    got = near_repeats(spark.createDataFrame([], SCHEMA)).collect()
    assert len(got) == 24 and all(r["n_pairs"] == 0 and r["expected"] is None for r in got)
