"""Weather parsing and yearly aggregates on unit rows built here."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException

from fieldwork.plans import weather as jobs
from fieldwork.sources import weather as src
from tests.tables import at, weather_line, write_tables

UNIT = [
    ("1950", "+0022", "1"),   # plus sign
    ("1950", "-0011", "5"),   # negative minimum
    ("1950", "-0400", "2"),   # colder, but rejected on quality
    ("1951", "+9999", "9"),   # only reading is missing: the year disappears
    ("1952", "-9999", "0"),   # not the sentinel
    ("1953", "00078", "4"),   # unsigned
    ("1953", "+0100", "A"),   # letter codes are rejected
]


@pytest.fixture
def unit_dir(spark, scratch):
    rows = [(i + 1, f"s-{r[0]}", weather_line(*r), at(i)) for i, r in enumerate(UNIT)]
    rows.append((1, "s-1950", weather_line(*UNIT[0]), at(0)))                  # delivered twice
    rows.append((50, "s-x", weather_line("1954", "-0050", "1")[:92], at(50)))  # 92 characters
    rows.append((51, "s-x", weather_line("1954", "-  50", "1"), at(51)))       # space padded
    rows.append((52, "s-x", weather_line("1955", "-0123", "1") + "\r", at(52)))  # trailing CR
    return write_tables(spark, scratch, weather_lines=rows)


def test_yearly_min(spark, unit_dir, scratch):
    out = os.path.join(scratch, "min")
    rejected = os.path.join(scratch, "rejected")
    got = sorted(tuple(r) for r in jobs.yearly_min_temperature(spark, unit_dir, out, rejected).collect())
    rejects = spark.read.parquet(os.path.join(rejected, "outcome=reject"))
    assert sorted(tuple(r) for r in rejects.select("line_id", "reason").collect()) == [
        (50, "short"), (51, "bad_temperature")]
    assert got == [("1950", -11), ("1952", -9999), ("1953", 78), ("1955", -123)]
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    text = "".join(open(os.path.join(out, p)).read() for p in parts)
    assert text == "1950\t-11\n1952\t-9999\n1953\t78\n1955\t-123\n"


def test_rejects_and_readings_cover_line_ids(spark, unit_dir):
    rejects = {r["line_id"]: r["reason"] for r in jobs.weather_rejects(spark, unit_dir).collect()}
    assert rejects == {50: "short", 51: "bad_temperature"}
    parsed = {r["line_id"]: r for r in jobs.parse_weather(spark, unit_dir).collect()}
    assert set(parsed) == {1, 2, 3, 4, 5, 6, 7, 52}
    assert parsed[6]["temperature"] == 78 and parsed[6]["month"] == 1 and parsed[6]["station"] == "0123456789A"
    assert parsed[4]["accepted"] is False and parsed[5]["accepted"] is True and parsed[7]["accepted"] is False


def test_one_pass_writes_readings_and_rejects(spark, unit_dir, scratch):
    out = os.path.join(scratch, "parsed")
    jobs.parse_weather(spark, unit_dir, out)
    rejects = spark.read.parquet(os.path.join(out, "outcome=reject"))
    assert sorted(tuple(r) for r in rejects.select("line_id", "reason").collect()) == [
        (50, "short"), (51, "bad_temperature")]


def test_max_coldest_and_quality(spark, unit_dir):
    assert sorted(tuple(r) for r in jobs.yearly_max_temperature(spark, unit_dir).collect()) == [
        ("1950", 22), ("1952", -9999), ("1953", 78), ("1955", -123)]
    coldest = {r["year"]: tuple(r) for r in jobs.coldest_reading_per_year(spark, unit_dir).collect()}
    assert coldest["1950"] == ("1950", -11, 2, "0123456789A", 1)
    summary = {(r["year"], r["quality"]): (r["n"], r["n_missing"], r["accepted_code"])
               for r in jobs.reading_quality_summary(spark, unit_dir).collect()}
    assert summary[("1950", "1")] == (1, 0, True) and summary[("1951", "9")] == (1, 1, True)
    assert summary[("1953", "A")] == (1, 0, False)


def test_read_weather_fails_or_drops(spark, scratch):
    path = os.path.join(scratch, "w.txt")
    with open(path, "w") as f:
        f.write(weather_line("1950", "+0022", "1") + "\n" + weather_line("1950", "+0022", "1")[:90] + "\n")
    assert src.read_weather(spark, path, "drop").count() == 1
    with pytest.raises(PySparkException):
        src.read_weather(spark, path).collect()


def test_trend_is_least_squares(spark, scratch):
    rows = [(i, "s", weather_line(str(y), f"{t:+05d}", "1", station="STATION0001"), at(i))
            for i, (y, t) in enumerate([(2000, -10), (2001, -7), (2002, -4), (2004, 2)])]
    rows.append((9, "s", weather_line("2000", "+0000", "1", station="STATION0002"), at(9)))
    folder = write_tables(spark, scratch, weather_lines=rows)
    got = {r["station"]: r for r in jobs.station_temperature_trend(spark, folder).collect()}
    assert set(got) == {"STATION0001"}
    assert got["STATION0001"]["n_years"] == 4
    assert got["STATION0001"]["slope"] == pytest.approx(3.0)
    assert got["STATION0001"]["intercept"] == pytest.approx(-6010.0)


def test_quantiles_within_tolerance(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {r["year"]: r for r in jobs.approx_yearly_temperature_quantiles(spark, data_dir).collect()}
    readings = (jobs.readings(spark, data_dir).where("accepted").dropDuplicates(["line_id"])
                .select("year", "temperature").collect())
    by_year: dict[str, list[int]] = {}
    for r in readings:
        by_year.setdefault(r["year"], []).append(r["temperature"])
    assert set(got) == set(by_year)
    import math
    for year, values in by_year.items():
        values.sort()
        n = len(values)
        assert got[year]["n_readings"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            v = got[year][col]
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= slack


def _observed(year: str, month_day: str, time: str, temperature: str = "+0010", quality: str = "1") -> str:
    line = weather_line(year, temperature, quality)
    return line[:19] + month_day + time + line[27:]


def test_station_coverage_counts_hours_once(spark, scratch):
    rows = [
        (1, "c", _observed("2000", "0229", "0300"), at(1)),   # leap day of a leap century
        (2, "c", _observed("2000", "0229", "0330"), at(2)),   # same hour, second reading
        (3, "c", _observed("2000", "0229", "0400"), at(3)),
        (1, "c", _observed("2000", "0229", "0300"), at(4)),   # delivered twice
        (4, "c", _observed("1900", "1231", "2359"), at(5)),   # last hour of a common century year
        (5, "c", _observed("1900", "0229", "1000"), at(6)),   # no such date
        (6, "c", _observed("1900", "0101", "2400"), at(7)),   # no such hour
        (7, "c", _observed("1900", "0102", "1000", "+9999"), at(8)),  # missing reading
        (8, "c", _observed("1900", "0103", "1000", "-0050", "2"), at(9)),  # rejected quality
    ]
    folder = write_tables(spark, scratch, weather_lines=rows)
    got = sorted(tuple(r) for r in jobs.weather_station_coverage(spark, folder).collect())
    assert got == [("0123456789A", "1900", 1, 1, 8760, 1 / 8760),
                   ("0123456789A", "2000", 3, 2, 8784, 2 / 8784)]
