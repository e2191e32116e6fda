"""Generated incident lines: parsing and reject reasons agree with a direct Python reading of the
rules. The lines are made up for the test."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fieldwork.sources import incidents as src

NUMBERS = ["1354326.897", "+12", "-0.5", "7", ".5", "5.", "n/a", "", " 12", "1e3", "--1", "12.3.4"]
TIMES = ["2014-05-01T10:00:00", "2014-13-01T00:00:00", "2014-02-30T00:00:00", "2014-05-01 10:00:00", ""]
CATEGORIES = ["ROBBERY", "robbery ", "OFFENSE", "Rape", ""]
TEXTS = ["40.4400", "", "-79.95", "x"]
DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


@st.composite
def incident_line(draw):
    fields = [draw(st.sampled_from(NUMBERS + ["X"])), draw(st.sampled_from(NUMBERS)),
              draw(st.sampled_from(TIMES)), "ADDR", draw(st.sampled_from(CATEGORIES)), "S", "Z",
              draw(st.sampled_from(TEXTS)), draw(st.sampled_from(TEXTS)), "extra", "more"]
    return "\t".join(fields[:draw(st.integers(min_value=1, max_value=11))])


def python_reason(line: str):
    f = line.split("\t")
    if len(f) < 5:
        return "short"
    if f[0] == "X" and f[4] == "OFFENSE":
        return "header"
    if not DECIMAL.fullmatch(f[0]) or not DECIMAL.fullmatch(f[1]):
        return "no_xy"
    if len(f) < 9 or f[7] == "" or f[8] == "":
        return "no_latlon"
    return None


def python_occurred(text: str):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(incident_line(), min_size=1, max_size=25))
def test_parsing_matches_python(spark, lines):
    rows = [(i, "b.tsv", line, dt.datetime(2020, 1, 1)) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id long, source_file string, line string, received_at timestamp_ntz")
    rejects = {r["line_id"]: r["reason"] for r in src.incident_rejects(df).collect()}
    assert rejects == {i: python_reason(l) for i, l in enumerate(lines) if python_reason(l)}
    typed = {r["line_id"]: r for r in src.parse_incidents(df).collect()}
    assert set(typed) == {i for i, l in enumerate(lines) if python_reason(l) not in ("short", "header")}
    for i, r in typed.items():
        f = lines[i].split("\t")
        assert r["x"] == (float(f[0]) if DECIMAL.fullmatch(f[0]) else None)
        assert r["y"] == (float(f[1]) if DECIMAL.fullmatch(f[1]) else None)
        assert r["occurred"] == python_occurred(f[2])
        assert r["category"] == f[4]
        assert r["lat"] == (f[7] if len(f) > 7 else None) and r["lon"] == (f[8] if len(f) > 8 else None)
