"""Builders for small input tables written by the tests themselves.

All rows are made up for the tests: the incident lines, addresses, coordinates and weather
records describe no real events or stations.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

SCHEMAS = {
    "text_lines": "line_id long, file_name string, line_no int, line string, received_at timestamp",
    "text_files": "file_id long, path string, body string, genre string, loaded_at timestamp",
    "incident_lines": "line_id long, source_file string, line string, received_at timestamp",
    "weather_lines": "line_id long, source_file string, line string, received_at timestamp",
    "search_terms": "term_id long, term string, match_mode string, added_at timestamp",
    "map_areas": ("area_id long, area_name string, center_x double, center_y double, radius_m double, "
                  "categories array<string>"),
}

T0 = dt.datetime(2020, 1, 1)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def write_tables(spark: SparkSession, folder: str, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def text_rows(lines: list[str], file_name: str = "f.txt") -> list[tuple]:
    return [(i + 1, file_name, i + 1, line, at(i)) for i, line in enumerate(lines)]


def incident_line(x: str, y: str, category: str, lat: str, lon: str,
                  occurred: str = "2014-05-01T10:00:00") -> str:
    return "\t".join([x, y, occurred, "100 BLOCK MAIN ST", category, "2702", "Z1", lat, lon])


def weather_line(year: str, temperature: str, quality: str, station: str = "0123456789A") -> str:
    head = "0000" + station + year + "0101" + "0000"
    return head.ljust(87, "0") + temperature + quality + "REMARKS"
