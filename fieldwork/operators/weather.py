"""Weather operators over typed readings (see :mod:`fieldwork.sources.weather`).

Minimum and maximum are not changed by a reading delivered twice, so those aggregates skip the
per-line-id de-duplication; every count de-duplicates first. A hot year or station is handled by the
map-side partial aggregation: each task sends at most one partial row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.sources.incidents import one_per_line_id
from fieldwork.sources.weather import ACCEPTED_QUALITIES, MISSING_TEMPERATURE


def accepted(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("accepted"))


def min_temperature(readings: DataFrame, by: Sequence[str] = ("year",)) -> DataFrame:
    """``*by, min_temperature``: smallest accepted temperature per group; groups without one absent."""
    return accepted(readings).groupBy(*by).agg(F.min("temperature").alias("min_temperature"))


def max_temperature(readings: DataFrame, by: Sequence[str] = ("year",)) -> DataFrame:
    """``*by, max_temperature``: largest accepted temperature per group."""
    return accepted(readings).groupBy(*by).agg(F.max("temperature").alias("max_temperature"))


def coldest_readings(readings: DataFrame, by: str = "year") -> DataFrame:
    """Per group the reading that set the minimum: ``min_temperature``, the smallest ``line_id`` and
    its ``station`` among readings at that temperature, and ``n_at_min`` distinct line ids there.

    First aggregate by (group, temperature) - at most one row per temperature value - then keep each
    group's coldest row; no join and no per-group list.
    """
    per_value = (accepted(readings)
                 .groupBy(by, "temperature")
                 .agg(F.count_distinct("line_id").alias("n_at_min"),
                      F.min(F.struct("line_id", "station")).alias("first")))
    coldest = per_value.groupBy(by).agg(
        F.min(F.struct("temperature", "n_at_min", "first")).alias("c"))
    return coldest.select(by,
                          F.col("c.temperature").alias("min_temperature"),
                          F.col("c.first.line_id").alias("line_id"),
                          F.col("c.first.station").alias("station"),
                          F.col("c.n_at_min").cast("long").alias("n_at_min"))


def quality_summary(readings: DataFrame) -> DataFrame:
    """``year, quality, n, n_missing, accepted_code`` over well-formed readings, one per line id."""
    distinct = one_per_line_id(readings.select("line_id", "year", "quality", "temperature"))
    return (distinct.groupBy("year", "quality")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("temperature") == MISSING_TEMPERATURE).cast("long").alias("n_missing"))
            .withColumn("accepted_code", F.col("quality").isin(*ACCEPTED_QUALITIES)))


def hourly_coverage(readings: DataFrame) -> DataFrame:
    """``station, year, n_readings, n_hours, hours_in_year, coverage`` over accepted readings with a
    valid observation hour: distinct line ids, distinct clock hours with at least one of them, the
    hours of that calendar year and the covered share. Shows which yearly minima rest on sparse data.

    Copies are removed by grouping on (station, year, hour, line id) and hours counted by grouping
    on (station, year, hour), both with map-side partial aggregation; a station-year has at most 8784
    hours, so the last grouping is small however hot the station is.
    """
    dated = accepted(readings).where(F.col("hour").isNotNull())
    per_hour = (dated.select("station", "year", "hour", "line_id").distinct()
                .groupBy("station", "year", "hour").agg(F.count(F.lit(1)).alias("n")))
    per_year = per_hour.groupBy("station", "year").agg(
        F.sum("n").alias("n_readings"), F.count(F.lit(1)).alias("n_hours"))
    y = F.col("year").try_cast("int")
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    hours_in_year = F.when(leap, F.lit(8784)).otherwise(F.lit(8760))
    return per_year.select(
        "station", "year", F.col("n_readings").cast("long").alias("n_readings"),
        F.col("n_hours").cast("long").alias("n_hours"), hours_in_year.alias("hours_in_year"),
        (F.col("n_hours") / hours_in_year).alias("coverage"))


def temperature_trend(station_minima: DataFrame) -> DataFrame:
    """``station, n_years, slope, intercept``: least-squares line of yearly minima against the year.

    Uses Spark's regression aggregates, which update means and co-moments incrementally instead of
    subtracting large sums, so years near 2000 do not cost precision. Stations with fewer than two
    years are left out.
    """
    year = F.col("year").cast("double")
    value = F.col("min_temperature").cast("double")
    fitted = station_minima.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.regr_slope(value, year).alias("slope"),
        F.regr_intercept(value, year).alias("intercept"))
    return fitted.where(F.col("n_years") >= 2).select("station", "n_years", "slope", "intercept")


def temperature_quantiles(readings: DataFrame, quantiles: Sequence[float] = (0.1, 0.5, 0.9),
                          accuracy: int = 10000) -> DataFrame:
    """``year, n_readings, p10, p50, p90``: exact counts and approximate percentiles per year.

    ``percentile_approx`` keeps a bounded-size quantile summary per group (relative rank error about
    1/accuracy), merged across tasks, instead of sorting each year's readings.
    """
    distinct = one_per_line_id(accepted(readings).select("line_id", "year", "temperature"))
    summary = distinct.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.percentile_approx("temperature", list(quantiles), accuracy).alias("q"))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return summary.select("year", "n_readings",
                          *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(names)])


def yearly_anomaly(readings: DataFrame, first_year: int = 1961, last_year: int = 1990) -> DataFrame:
    """``year, anomaly, n_months, n_stations``: how much warmer than normal each year was, in tenths of a degree.

    Every station is compared with itself only, so stations that open or close don't shift the result. A station's
    normal for a calendar month is the mean of its monthly means in the years from ``first_year`` to ``last_year``;
    months without a normal are left out. Each station and month weighs the same.
    """
    dated = accepted(readings).where("month IS NOT NULL").select("line_id", "station", "year", "month", "temperature")
    monthly = one_per_line_id(dated).groupBy("station", "month", "year").agg(F.avg("temperature").alias("mean"))
    # One row for each year of a station's month, so a window stays small however many readings there are.
    is_normal = F.col("year").try_cast("int").between(first_year, last_year)
    normal = F.avg(F.when(is_normal, F.col("mean"))).over(Window.partitionBy("station", "month"))
    anomalies = monthly.select("station", "year", (F.col("mean") - normal).alias("anomaly")).where("anomaly IS NOT NULL")
    per_station = anomalies.groupBy("year", "station").agg(F.sum("anomaly").alias("total"), F.count("*").alias("n"))
    return per_station.groupBy("year").agg(
        F.round(F.sum("total") / F.sum("n"), 6).alias("anomaly"), F.sum("n").alias("n_months"),
        F.count("*").alias("n_stations"))


def missing_hours(readings: DataFrame) -> DataFrame:
    """``station, gap_start, gap_end, n_hours``: every run of clock hours without an accepted reading between two
    hours that have one. ``gap_start`` is the first missing hour, ``gap_end`` the next hour with a reading.

    Readings are first reduced to distinct hours, at most 8,784 for a station and year, which a window then walks.
    """
    hours = accepted(readings).where("hour IS NOT NULL").select("station", "hour").distinct()

    def part(start: int, length: int):
        return F.substring("hour", start, length).cast("int")

    at = F.make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2), F.lit(0), F.lit(0))
    walked = hours.select("station", at.alias("gap_end")).withColumn(
        "before", F.lag("gap_end").over(Window.partitionBy("station").orderBy("gap_end")))
    apart = (F.col("gap_end") - F.col("before")).cast("interval hour").cast("long")
    return walked.where(apart > 1).select(
        "station", (F.col("before") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"), "gap_end", (apart - 1).alias("n_hours"))


def daily_minima(readings: DataFrame, station: str) -> DataFrame:
    """``day, min_temperature`` of one station, for days with an accepted reading."""
    chosen = readings.where((F.col("station") == station) & F.col("day").isNotNull())
    return min_temperature(chosen, by=("day",))
