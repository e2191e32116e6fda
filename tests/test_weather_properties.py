"""Generated weather lines: parsing, acceptance and yearly minima agree with a direct Python reading
of the fixed-width rules. The lines are made up for the test."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fieldwork.operators import weather as ops
from fieldwork.sources import weather as src

TEMPERATURES = ["+0022", "-0011", "00078", "+9999", "09999", "-9999", "+  10", "+-022", "12345", "+002"]
QUALITIES = list("0145923AMU")


@st.composite
def weather_line(draw):
    year = draw(st.sampled_from(["1950", "1951", "2001"]))
    month = draw(st.sampled_from(["01", "12", "1x"]))
    head = ("0000" + "STATION0001" + year + month + "01" + "0000").ljust(87, "0")
    line = head + draw(st.sampled_from(TEMPERATURES)) + draw(st.sampled_from(QUALITIES)) + "REST"
    line = line[:draw(st.sampled_from([len(line), 93, 92, 60]))]
    return line + ("\r" if draw(st.booleans()) else "")


def python_reading(line: str):
    text = line[:-1] if line.endswith("\r") else line
    if len(text) < 93 or not re.fullmatch(r"[-+0-9][0-9]{4}", text[87:92]):
        return None
    temperature = int(text[87:92])
    return (text[15:19], temperature, temperature != 9999 and text[92] in "01459")


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(weather_line(), min_size=1, max_size=25))
def test_parsing_matches_python(spark, lines):
    rows = [(i, "s", line, dt.datetime(2020, 1, 1)) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id long, source_file string, line string, received_at timestamp_ntz")
    parsed = {r["line_id"]: (r["year"], r["temperature"], r["accepted"]) for r in src.parse_weather(df).collect()}
    want = {i: python_reading(l) for i, l in enumerate(lines) if python_reading(l)}
    assert parsed == want
    rejects = {r["line_id"] for r in src.weather_rejects(df).collect()}
    assert rejects == set(range(len(lines))) - set(want)
    minima: dict[str, int] = {}
    for year, temperature, accepted in want.values():
        if accepted:
            minima[year] = min(temperature, minima.get(year, temperature))
    got = {r["year"]: r["min_temperature"] for r in ops.min_temperature(src.parse_weather_lines(df)).collect()}
    assert got == minima


@st.composite
def dated_line(draw):
    station = draw(st.sampled_from(["STATION0001", "STATION0002"]))
    year = draw(st.sampled_from(["1900", "2000", "2001"]))
    day = draw(st.sampled_from(["0101", "0229", "0230", "1231", "13x1"]))
    time = draw(st.sampled_from(["0000", "0059", "0100", "2359", "2400", "x100"]))
    temperature = draw(st.sampled_from(["+0022", "-0011", "+9999"]))
    quality = draw(st.sampled_from(["1", "5", "2"]))
    return ("0000" + station + year + day + time).ljust(87, "0") + temperature + quality + "REST"


def python_hour(text: str):
    digits = text[15:25]
    if not re.fullmatch(r"[0-9]{10}", digits) or digits[8:10] > "23":
        return None
    try:
        dt.date(int(digits[0:4]), int(digits[4:6]), int(digits[6:8]))
    except ValueError:
        return None
    return digits


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(dated_line(), min_size=1, max_size=30), copies=st.lists(st.integers(0, 29), max_size=5))
def test_hourly_coverage_matches_python(spark, lines, copies):
    rows = [(i, "s", line, dt.datetime(2020, 1, 1)) for i, line in enumerate(lines)]
    rows += [rows[c] for c in copies if c < len(rows)]
    df = spark.createDataFrame(rows, "line_id long, source_file string, line string, received_at timestamp_ntz")
    got = {(r["station"], r["year"]): (r["n_readings"], r["n_hours"], r["hours_in_year"])
           for r in ops.hourly_coverage(src.parse_weather_lines(df)).collect()}
    readings: dict[tuple[str, str], set[int]] = {}
    hours: dict[tuple[str, str], set[str]] = {}
    for i, line in enumerate(lines):
        reading, hour = python_reading(line), python_hour(line)
        if reading and reading[2] and hour:
            key = (line[4:15], line[15:19])
            readings.setdefault(key, set()).add(i)
            hours.setdefault(key, set()).add(hour)
    leap = {"1900": 8760, "2000": 8784, "2001": 8760}
    want = {k: (len(v), len(hours[k]), leap[k[1]]) for k, v in readings.items()}
    assert got == want
