"""Incident parsing, counts, distance tests and map documents on unit rows built here."""

from __future__ import annotations

import os
import xml.etree.ElementTree as ET

import pytest
from pyspark.errors import PySparkException
from fieldwork.operators import incidents as ops
from fieldwork.operators import kml
from fieldwork.plans import incidents as jobs
from fieldwork.sources import incidents as src
from tests.tables import at, incident_line, write_tables

HEADER = "\t".join(["X", "Y", "OCCURRED", "ADDRESS", "OFFENSE", "STATUTE", "ZONE", "LAT", "LON"])
CX, CY = "1354326.897", "411447.7828"
# Unit rows: (x, y, category, lat, lon), purposes noted.
UNIT = [
    (CX, CY, "AGGRAVATED ASSAULT", "40.4400", "-79.9500"),          # at the centre, trailing zeros
    (CX, CY, "AGGRAVATED ASSAULT", "40.4400", "-79.9500"),          # same text, second line id
    ("1354626.897", "411847.7828", "Aggravated Assault", "40.4411", "-79.9489"),  # 500 ft
    ("1355326.897", "411447.7828", "aggravated assault", "40.4400", "-79.9464"),  # 1000 ft
    ("1355326.897", "412447.7828", "AGGRAVATED ASSAULT", "40.4427", "-79.9464"),  # outside circle
    (CX, CY, "ROBBERY", "40.4400", "-79.9500"),                     # other category
    ("n/a", "n/a", "Rape", "n/a", "n/a"),                            # counts without coordinates
    (CX, CY, "ARMED ROBBERY", "40.4400", "-79.9500"),               # equality, not substring
]


def unit_lines():
    rows = [(100, "b0.tsv", HEADER, at(0))]
    rows += [(101 + i, "b0.tsv", incident_line(*r), at(i + 1)) for i, r in enumerate(UNIT)]
    rows += [(101, "b0.tsv", incident_line(*UNIT[0]), at(1))]           # delivered twice
    rows += [(200, "b1.tsv", "1\t2\t3\t4", at(20)), (201, "b1.tsv", "", at(21))]  # short lines
    rows += [(202, "b1.tsv", "\t".join([CX, CY, "bad", "-", "ROBBERY ", "-", "-", "", "-79.95"]), at(22))]
    return rows


@pytest.fixture
def unit_dir(spark, scratch):
    return write_tables(spark, scratch, incident_lines=unit_lines(), map_areas=[
        (1, "centre 350", 1354326.897, 411447.7828, 350.0, ["aggravated assault", "AGGRAVATED ASSAULT"]),
        (2, "centre 0", 1354326.897, 411447.7828, 0.0, ["aggravated assault"]),
        (3, "far <away> & co", 0.0, 0.0, 10.0, ["robbery"])])


def test_counts(spark, unit_dir):
    assert [tuple(r) for r in jobs.category_count(spark, unit_dir).collect()] == [("rapeorrobbery", 2)]
    assert [tuple(r) for r in jobs.radius_count(spark, unit_dir).collect()] == [
        ("oaklandaggravatedassaults", 4)]
    counts = {r["category"]: r["n"] for r in jobs.category_counts(spark, unit_dir).collect()}
    assert counts["aggravated assault"] == 5 and counts["robbery"] == 1 and counts["robbery "] == 1


def test_boundary_is_inclusive(spark):
    df = spark.createDataFrame([(1, 3.0, 4.0), (2, 3.0, 4.000001)], "line_id long, x double, y double")
    kept = ops.within_radius(df, (0.0, 0.0), 5.0, units_per_m=1.0)
    assert [r["line_id"] for r in kept.collect()] == [1]


def test_parse_and_rejects_partition_line_ids(spark, unit_dir):
    parsed = {r["line_id"] for r in jobs.parse_incidents(spark, unit_dir).collect()}
    rejects = {r["line_id"]: r["reason"] for r in jobs.incident_rejects(spark, unit_dir).collect()}
    assert rejects == {100: "header", 200: "short", 201: "short", 107: "no_xy", 202: "no_latlon"}
    assert parsed == {101 + i for i in range(len(UNIT))} | {202}
    records = {r["line_id"]: r for r in jobs.parse_incidents(spark, unit_dir).collect()}
    assert records[101]["lat"] == "40.4400" and records[101]["x"] == 1354326.897
    assert records[202]["occurred"] is None and records[202]["category"] == "ROBBERY "


def test_one_pass_writes_records_and_rejects(spark, unit_dir, scratch):
    from tests.conftest import normalised

    out = os.path.join(scratch, "parsed")
    records = jobs.parse_incidents(spark, unit_dir, out)
    rejects = spark.read.parquet(os.path.join(out, "outcome=reject"))
    want = jobs.incident_rejects(spark, unit_dir)
    assert normalised(rejects.select(*want.columns).collect()) == normalised(want.collect())
    assert records.count() == 9


def test_read_incidents_fails_or_drops(spark, scratch):
    path = os.path.join(scratch, "in.tsv")
    with open(path, "w") as f:
        f.write(HEADER + "\n" + incident_line(*UNIT[0]) + "\n1\t2\t3\t4\n")
    assert src.read_incidents(spark, path, "drop").count() == 2
    with pytest.raises(PySparkException):
        src.read_incidents(spark, path).collect()


def test_sweep_never_falls(spark, unit_dir):
    rows = [tuple(r) for r in jobs.radius_count_sweep(spark, unit_dir).orderBy("radius_m").collect()]
    assert len(rows) == 20 and rows[0][0] == 50 and rows[-1][0] == 1000
    assert all(a[1] <= b[1] for a, b in zip(rows, rows[1:]))
    assert dict(rows)[350] == 4


def test_nearest_ties_by_line_id(spark, unit_dir):
    got = [tuple(r)[:2] for r in jobs.nearest_incidents(spark, unit_dir, k=3).collect()]
    assert got == [(1, 101), (2, 102), (3, 103)]


def _parse(doc):
    assert doc.startswith("<?xml")
    return ET.fromstring(doc.encode("utf-8"))


def test_documents_do_not_depend_on_partitioning(spark):
    pairs = spark.createDataFrame([(f"-79.{i:04d},40.{(7 * i) % 9999:04d}",) for i in range(500)],
                                  "coordinates string")
    one = kml.kml_points(pairs.coalesce(1), "n", slices=1).first()
    many = kml.kml_points(pairs.repartition(13), "n", slices=7).first()
    assert one["kml"] == many["kml"] and one["n_points"] == 500


def test_busy_location_spreads_over_slices(spark):
    pairs = spark.createDataFrame([(i, "-79.9500,40.4400" if i % 3 else f"-79.{i:04d},40.0000")
                                   for i in range(3000)], "line_id long, coordinates string")
    slices = kml._slices(pairs, (), "coordinates", 8)
    assert slices.count() > 2
    one = kml.kml_polygon(pairs, "n", slices=1).first()
    many = kml.kml_polygon(pairs, "n", slices=8).first()
    assert one["coordinates"] == many["coordinates"] and many["n_points"] == 3000


def test_monthly_counts_use_occurrence(spark, scratch):
    rows = [(1, "b", incident_line(CX, CY, "THEFT", "1", "2", "2014-05-31T23:59:59"), at(60 * 24 * 40)),
            (2, "b", incident_line(CX, CY, "theft", "1", "2", "2014-06-01T00:00:00"), at(0)),
            (3, "b", incident_line(CX, CY, "theft", "1", "2", "2014-13-01T00:00:00"), at(0))]
    folder = write_tables(spark, scratch, incident_lines=rows)
    got = sorted((str(r["month"]), r["category"], r["n"]) for r in jobs.monthly_category_counts(spark, folder).collect())
    assert got == [("2014-05-01", "theft", 1), ("2014-06-01", "theft", 1)]


def test_radius_filter_reaches_parquet_scan(spark, unit_dir, scratch):
    typed = os.path.join(scratch, "typed")
    jobs.parse_incidents(spark, unit_dir, typed)
    chosen = ops.within_radius(spark.read.parquet(os.path.join(typed, "outcome=record")),
                               (1354326.897, 411447.7828), 350.0)
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: [", 1)[1]
    assert "GreaterThanOrEqual(x," in pushed and "LessThanOrEqual(x," in pushed
    assert sorted(r["line_id"] for r in chosen.collect()) == [101, 102, 103, 104, 106, 108, 202]
    assert jobs.parse_incidents(spark, unit_dir).groupBy("line_id").count().where("count > 1").count() == 0


def test_arrival_lag_against_brute_force(spark, data_root):
    import math

    data_dir = os.path.join(data_root, "odd")
    got = {r["category"]: r for r in jobs.incident_arrival_lag(spark, data_dir).collect()}
    recs = (jobs.records(spark, data_dir).where("occurred IS NOT NULL")
            .select("line_id", "category", "occurred", "received_at").distinct().collect())
    lags: dict[str, list[float]] = {}
    for r in recs:
        lags.setdefault(r["category"].lower(), []).append(
            (r["received_at"] - r["occurred"]).total_seconds() / 3600.0)
    assert set(got) == set(lags)
    for cat, values in lags.items():
        values.sort()
        row = got[cat]
        assert row["n"] == len(values) and row["n_late"] == sum(v > 6.0 for v in values)
        assert row["max_lag_hours"] == pytest.approx(values[-1])
        n = len(values)
        for q, col in ((0.5, "p50_lag_hours"), (0.9, "p90_lag_hours"), (0.99, "p99_lag_hours")):
            positions = [i + 1 for i, v in enumerate(values) if v == pytest.approx(row[col])]
            assert positions and min(abs(p - math.ceil(q * n)) for p in positions) <= max(1, n // 100)


def test_area_join_without_broadcast_agrees(spark, data_root):
    from fieldwork.operators import areas

    data_dir = os.path.join(data_root, "sf0.01")
    recs = jobs.records(spark, data_dir)
    area_table = spark.read.parquet(os.path.join(data_dir, "map_areas.parquet"))
    cols = ["area_id", "line_id", "distance_ft"]
    small = areas.incidents_in_areas(recs, area_table).select(*cols)
    shuffled = areas.incidents_in_areas(recs, area_table, max_broadcast_keys=0).select(*cols)
    assert "BroadcastHashJoin" not in shuffled._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, shuffled.collect()))


def test_command_line_job_writes_its_output(spark, unit_dir, scratch):
    from fieldwork.__main__ import main

    out = os.path.join(scratch, "cli-radius")
    main(["radius_count", unit_dir, "--output", out])
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert "".join(open(os.path.join(out, p)).read() for p in parts) == "oaklandaggravatedassaults\t4\n"


def test_repeat_locations_rank_ties_and_singles(spark, scratch):
    rows = [
        (1, "b", incident_line(CX, CY, "ROBBERY", "40.5", "-79.9"), at(1)),
        (2, "b", incident_line(CX, CY, "robbery", "40.5", "-79.9"), at(2)),    # same category, other case
        (1, "b", incident_line(CX, CY, "ROBBERY", "40.5", "-79.9"), at(3)),    # delivered twice
        (3, "b", incident_line(CX, CY, "THEFT", "40.50", "-79.9"), at(4)),     # other text, other location
        (4, "b", incident_line(CX, CY, "THEFT", "40.50", "-79.9"), at(5)),
        (5, "b", incident_line(CX, CY, "RAPE", "40.50", "-79.9"), at(6)),
        (6, "b", incident_line(CX, CY, "THEFT", "40.1", "-79.1"), at(7)),      # a single incident
        (7, "b", incident_line(CX, CY, "THEFT", "", "-79.1"), at(8)),          # no latitude
        (8, "b", incident_line(CX, CY, "THEFT", "", "-79.1"), at(9)),
        (9, "b", incident_line(CX, CY, "ARSON", "40.6", "-79.0"), at(10)),     # ties with the first
        (10, "b", incident_line(CX, CY, "THEFT", "40.6", "-79.0"), at(11)),
    ]
    folder = write_tables(spark, scratch, incident_lines=rows)
    got = [tuple(r) for r in jobs.incident_repeat_locations(spark, folder).orderBy("rank").collect()]
    assert got == [(1, "-79.9,40.50", 3, 2), (2, "-79.0,40.6", 2, 2), (3, "-79.9,40.5", 2, 1)]
    assert [tuple(r) for r in jobs.incident_repeat_locations(spark, folder, k=1).collect()] == [got[0]]
