"""Weather jobs over ``weather_lines`` (raw fixed-width observations)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.operators import weather as ops
from fieldwork.plans._common import output_dir, table
from fieldwork.sources import weather as src
from fieldwork.sources.keyvalue import write_key_values


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of every well-formed weather line, copies not yet removed."""
    return src.parse_weather_lines(table(spark, data_dir, "weather_lines"))


def parse_weather(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed readings, one per well-formed line id.

    One pass over the lines writes both outputs under ``output``: ``outcome=reading`` holds the typed
    readings and ``outcome=reject`` the malformed lines with their reason (as :func:`weather_rejects`).
    """
    folder = output_dir(spark, output, "weather_readings")
    both = src.readings_and_rejects(table(spark, data_dir, "weather_lines"))
    both.write.mode("errorifexists").partitionBy("outcome").parquet(folder)
    return spark.read.parquet(f"{folder}/outcome=reading").select(*src.READING_COLUMNS)


def weather_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.weather_rejects(table(spark, data_dir, "weather_lines"))


def yearly_min_temperature(spark: SparkSession, data_dir: str, output: str | None = None,
                           rejects_output: str | None = None) -> DataFrame:
    """``year, min_temperature`` of accepted readings; written as ``year<TAB>minimum`` sorted by year,
    with malformed lines set aside to ``rejects_output``.

    The lines are read once: one hash aggregation groups well-formed lines by year (the minimum of
    the accepted ones) and malformed lines by the line itself (one row per line id), and the small
    result is written partitioned by outcome.
    """
    tagged = src.readings_and_rejects(table(spark, data_dir, "weather_lines"))
    reading = F.col("outcome") == "reading"
    grouped = tagged.groupBy(
        "outcome", F.when(reading, F.col("year")).alias("year"),
        *[F.when(~reading, F.col(c)).alias(c) for c in ("line_id", "source_file", "reason", "line")],
    ).agg(F.min(F.when(F.col("accepted"), F.col("temperature"))).alias("min_temperature"))
    folder = output_dir(spark, rejects_output, "weather_rejects")
    grouped.write.mode("errorifexists").partitionBy("outcome").parquet(folder)
    minima = (spark.read.parquet(f"{folder}/outcome=reading")
              .where(F.col("min_temperature").isNotNull()).select("year", "min_temperature"))
    write_key_values(minima, output_dir(spark, output, "yearly_min_temperature"), "year",
                     "min_temperature")
    return minima


def yearly_max_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.max_temperature(readings(spark, data_dir))


def station_yearly_min_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.min_temperature(readings(spark, data_dir), by=("station", "year"))


def monthly_min_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    dated = readings(spark, data_dir).where("month IS NOT NULL")
    return ops.min_temperature(dated, by=("year", "month"))


def coldest_reading_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.coldest_readings(readings(spark, data_dir))


def reading_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.quality_summary(readings(spark, data_dir))


def station_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.temperature_trend(station_yearly_min_temperature(spark, data_dir))


def weather_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and year, how many clock hours have an accepted reading, beside the reading count,
    to see which minima rest on sparse observation."""
    return ops.hourly_coverage(readings(spark, data_dir))


def approx_yearly_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.temperature_quantiles(readings(spark, data_dir))


def yearly_temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """How warm each year was against the stations' own normals of 1961 to 1990."""
    return ops.yearly_anomaly(readings(spark, data_dir))


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stretch of hours in which a station delivered no usable temperature: cold spells its minima may miss."""
    return ops.missing_hours(readings(spark, data_dir))
