"""Jobs that take raw text files. All file contents are made up for the tests."""

from __future__ import annotations

import os

from fieldwork.functions.geo import FIXED_POINT
from fieldwork.plans import raw_files


def _write(folder: str, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as file:
            file.write(content)
    return folder


def _incident(category: str, feet_away: float = 0.0, lat: str = "37.8", lon: str = "-122.2") -> str:
    x, y = FIXED_POINT
    return "\t".join([str(x + feet_away), str(y), "1/2/2007", "street", category, "", "", lat, lon])


def test_incident_report_without_matches_writes_no_document(spark, scratch):
    source = _write(f"{scratch}/in", {"a.txt": _incident("fraud").encode()})
    assert raw_files.raw_incident_report(spark, source, f"{scratch}/out").collect() == []
    assert not os.path.exists(f"{scratch}/out/points")


def test_text_report_over_files_with_mixed_line_endings(spark, scratch):
    source = _write(f"{scratch}/in", {"a": b"\xef\xbb\xbfaction\r\n\r\nNation", "b": b"action\n", "c": b""})
    row = raw_files.raw_text_report(spark, source, " tion ", f"{scratch}/hits").collect()[0].asDict()
    assert row == {"n_lines": 4, "n_words": 3, "n_distinct_words": 2, "n_symbols": 19, "n_distinct_symbols": 8,
                   "n_distinct_letters": 7, "n_hits": 3}
    hits = [r.value for r in spark.read.text(f"{scratch}/hits").collect()]
    assert sorted(hits) == ["Nation", "action", "action"]


def test_text_report_of_an_empty_folder_is_all_zeros(spark, scratch):
    os.makedirs(f"{scratch}/in")
    row = raw_files.raw_text_report(spark, f"{scratch}/in").collect()
    assert [tuple(r) for r in row] == [(0,) * 7]


def _weather(year: str, temperature: str, quality: str = "1") -> str:
    return f"{'0' * 15}{year}01011200".ljust(87, "0") + temperature + quality


def test_weather_minima_set_malformed_lines_aside_with_their_file(spark, scratch):
    source = _write(f"{scratch}/in", {
        "1950/one": "\n".join([_weather("1950", "-0011"), _weather("1950", "-0300", "2"), "bad", "bad"]).encode(),
        "1951/two": "\r\n".join([_weather("1950", "-0020"), _weather("1951", "+9999"),
                                 _weather("1952", "+0007")]).encode()})
    minima = raw_files.raw_weather_minima(spark, source, f"{scratch}/minima", f"{scratch}/rejects")
    assert sorted(map(tuple, minima.collect())) == [("1950", -20), ("1952", 7)]
    assert [r.value for r in spark.read.text(f"{scratch}/minima").collect()] == ["1950\t-20", "1952\t7"]
    [reject] = spark.read.parquet(f"{scratch}/rejects").collect()
    assert reject.source_file.endswith("1950/one") and (reject.reason, reject.line, reject.n) == ("short", "bad", 2)
