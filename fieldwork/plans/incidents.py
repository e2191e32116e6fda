"""Incident jobs over ``incident_lines`` (raw tab-separated records) and ``map_areas``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldwork.functions.geo import FIXED_POINT
from fieldwork.operators import areas as area_ops
from fieldwork.operators import incidents as ops
from fieldwork.operators import near_repeat
from fieldwork.operators import weather as weather_ops
from fieldwork.plans._common import keep, output_dir, table
from fieldwork.plans.weather import readings
from fieldwork.sources import incidents as src
from fieldwork.sources.keyvalue import write_key_values

# Combined categories and label of the robbery-or-rape count.
ROBBERY_OR_RAPE = ("robbery", "rape")
ROBBERY_OR_RAPE_LABEL = "rapeorrobbery"
# Label, category and radius of the aggravated-assault count near the fixed point.
ASSAULT_LABEL = "oaklandaggravatedassaults"
ASSAULT_RADIUS_M = 350.0
# Weather station (both of its ids) whose temperatures are set against the incidents.
WEATHER_STATION = "92121138581"
# Radii of the sweep: 50 to 1000 metres in steps of 50.
SWEEP_RADII_M = tuple(range(50, 1001, 50))


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of every usable incident line, copies not yet removed."""
    return src.parse_incident_lines(table(spark, data_dir, "incident_lines"))


def parse_incidents(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The typed incident table, one row per usable line id.

    One pass over the lines writes both outputs under ``output``: ``outcome=record`` holds the typed
    table and ``outcome=reject`` the set-aside lines with their reason (as :func:`incident_rejects`).
    """
    folder = output_dir(spark, output, "incidents")
    both = src.records_and_rejects(table(spark, data_dir, "incident_lines"))
    both.write.mode("errorifexists").partitionBy("outcome").parquet(folder)
    return spark.read.parquet(f"{folder}/outcome=record").select(*src.RECORD_COLUMNS)


def incident_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, source_file, reason, line`` of lines that cannot be counted or mapped."""
    return src.incident_rejects(table(spark, data_dir, "incident_lines"))


def category_count(spark: SparkSession, data_dir: str, categories=ROBBERY_OR_RAPE,
                   label: str = ROBBERY_OR_RAPE_LABEL, output: str | None = None) -> DataFrame:
    """``label, n``: one combined count of ``categories``; also written as ``label<TAB>n``."""
    counted = keep(ops.category_count(records(spark, data_dir), categories, label), spark,
                   "category_count")
    write_key_values(counted, output_dir(spark, output, "category_count"), "label", "n")
    return counted


def radius_count(spark: SparkSession, data_dir: str, radius_m: float = ASSAULT_RADIUS_M,
                 categories=(ops.AGGRAVATED_ASSAULT,), center=FIXED_POINT,
                 label: str = ASSAULT_LABEL, output: str | None = None) -> DataFrame:
    """``label, n``: records of ``categories`` within ``radius_m`` of ``center``; also written as
    ``label<TAB>n``."""
    counted = keep(ops.radius_count(records(spark, data_dir), categories, center, radius_m, label),
                   spark, "radius_count")
    write_key_values(counted, output_dir(spark, output, "radius_count"), "label", "n")
    return counted


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.category_counts(records(spark, data_dir))


def monthly_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.monthly_category_counts(records(spark, data_dir))


def within_radius_incidents(spark: SparkSession, data_dir: str, radius_m: float = ASSAULT_RADIUS_M,
                            categories=(ops.AGGRAVATED_ASSAULT,), center=FIXED_POINT) -> DataFrame:
    return ops.incidents_within(records(spark, data_dir), categories, center, radius_m)


def radius_category_breakdown(spark: SparkSession, data_dir: str, radius_m: float = ASSAULT_RADIUS_M,
                              center=FIXED_POINT) -> DataFrame:
    return ops.radius_category_breakdown(records(spark, data_dir), center, radius_m)


def radius_count_sweep(spark: SparkSession, data_dir: str, radii_m=SWEEP_RADII_M,
                       categories=(ops.AGGRAVATED_ASSAULT,), center=FIXED_POINT) -> DataFrame:
    return ops.radius_sweep(records(spark, data_dir), categories, center, radii_m)


def nearest_incidents(spark: SparkSession, data_dir: str, k: int = 100,
                      categories=(ops.AGGRAVATED_ASSAULT,), center=FIXED_POINT) -> DataFrame:
    return ops.nearest(records(spark, data_dir), categories, center, k)


def coordinate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.coordinate_pairs(records(spark, data_dir))


def incident_repeat_locations(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` map locations with the most distinct incidents (two or more), with how many offense
    categories occur there, for repeat-location analysis of the map layers."""
    return ops.repeat_locations(records(spark, data_dir), k)


def radius_counts_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """``area_id, n`` for every stored map area with at least one counted record."""
    return area_ops.area_counts(records(spark, data_dir), table(spark, data_dir, "map_areas"))


def incident_arrival_lag(spark: SparkSession, data_dir: str, allowance_hours: float = 6.0) -> DataFrame:
    """Per category, arrival delays after occurrence: the basis for a stream's lateness allowance."""
    return ops.arrival_lag(records(spark, data_dir), allowance_hours)


def near_repeat_assaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of aggravated assaults by distance and weeks apart, against the number expected by chance."""
    assaults = ops.filter_categories(records(spark, data_dir), (ops.AGGRAVATED_ASSAULT,))
    return near_repeat.near_repeats(assaults)


def assaults_by_temperature(spark: SparkSession, data_dir: str, station: str = WEATHER_STATION) -> DataFrame:
    """Aggravated assaults a day at each level of the daily minimum temperature at ``station``."""
    minima = weather_ops.daily_minima(readings(spark, data_dir), station)
    return ops.counts_by_temperature(records(spark, data_dir), minima, (ops.AGGRAVATED_ASSAULT,))


def nearest_map_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored map area nearest to every incident, so that those outside all areas have one to report to."""
    return area_ops.nearest_areas(records(spark, data_dir), table(spark, data_dir, "map_areas"))
