"""Incident operators: category and distance filters, counts, rankings and coordinate pairs.

They take typed records (see :mod:`fieldwork.sources.incidents`). Categories are compared ignoring
case over the whole field, without trimming. Distances are planar, in feet, in double precision, with
the boundary included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.functions.geo import FEET_PER_METRE, FIXED_POINT, planar_distance, radius_feet
from fieldwork.functions.text import lower_per_character
from fieldwork.sources.incidents import has_latlon, one_per_line_id

# Category of the distance and map jobs.
AGGRAVATED_ASSAULT = "aggravated assault"


def category_key(category: str | Column = "category") -> Column:
    """The grouping key of a category: lower-cased character by character, not trimmed."""
    return lower_per_character(F.col(category) if isinstance(category, str) else category)


def of_categories(categories: Sequence[str]) -> Column:
    """True when the record's category equals one of ``categories``, ignoring case."""
    return category_key().isin(*sorted({"".join(ch.lower() for ch in c) for c in categories}))


def _box(center: tuple[float, float], radius_m: float, units_per_m: float) -> Column:
    """A square around the circle, padded so rounding can never exclude a point inside it. On a
    Parquet table with ``x`` and ``y`` columns these range tests reach the scan as pushed filters and
    skip row groups whose statistics lie outside the square."""
    reach = radius_m * units_per_m * (1 + 1e-9) + 1e-6
    return (F.col("x").between(center[0] - reach, center[0] + reach)
            & F.col("y").between(center[1] - reach, center[1] + reach))


def near(center: tuple[float, float], radius_m: float | str | Column,
         units_per_m: float = FEET_PER_METRE) -> Column:
    """True when x and y are numbers and the record lies within the radius (metres) of ``center``."""
    distance = planar_distance("x", "y", center[0], center[1])
    cond = F.col("x").isNotNull() & F.col("y").isNotNull()
    if isinstance(radius_m, (int, float)):
        cond = cond & _box(center, float(radius_m), units_per_m)
    return cond & (distance <= radius_feet(radius_m, units_per_m))


def filter_categories(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Rows whose category equals one of ``categories``, ignoring case, whole field, no trimming."""
    return df.where(of_categories(categories))


def within_radius(df: DataFrame, center: tuple[float, float], radius_m: float,
                  units_per_m: float = FEET_PER_METRE) -> DataFrame:
    """Rows within ``radius_m`` metres of ``center`` (planar, boundary included); rows without
    numeric ``x`` and ``y`` are left out."""
    return df.where(near(center, radius_m, units_per_m))


def with_distance(records: DataFrame, center: tuple[float, float] = FIXED_POINT,
                  name: str = "distance_ft") -> DataFrame:
    return records.withColumn(name, planar_distance("x", "y", center[0], center[1]))


def labelled_count(records: DataFrame, label: str) -> DataFrame:
    """``label, n`` with one row, or no row at all when there is no record.

    Grouping by the label literal gives an empty result on empty input, as a keyed count does.
    """
    return records.groupBy(F.lit(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))


def _once_each(records: DataFrame) -> DataFrame:
    """One row per line id; records of raw files have none, so each of them counts."""
    return one_per_line_id(records.select("line_id")) if "line_id" in records.columns else records


def category_count(records: DataFrame, categories: Sequence[str], label: str) -> DataFrame:
    """One combined count of the records of ``categories`` under ``label``."""
    return labelled_count(_once_each(records.where(of_categories(categories))), label)


def radius_count(records: DataFrame, categories: Sequence[str], center: tuple[float, float],
                 radius_m: float, label: str) -> DataFrame:
    """Count of the records of ``categories`` within ``radius_m`` metres of ``center``."""
    chosen = records.where(of_categories(categories) & near(center, radius_m))
    return labelled_count(_once_each(chosen), label)


def category_counts(records: DataFrame) -> DataFrame:
    """``category, n``: records per lower-cased category."""
    distinct = one_per_line_id(records.select("line_id", "category"))
    return distinct.groupBy(category_key().alias("category")).agg(F.count(F.lit(1)).alias("n"))


def monthly_category_counts(records: DataFrame) -> DataFrame:
    """``month, category, n``: records per calendar month of occurrence and lower-cased category."""
    dated = records.where(F.col("occurred").isNotNull()).select("line_id", "occurred", "category")
    distinct = one_per_line_id(dated)
    month = F.trunc(F.to_date("occurred"), "month").alias("month")
    return distinct.groupBy(month, category_key().alias("category")).agg(F.count(F.lit(1)).alias("n"))


def incidents_within(records: DataFrame, categories: Sequence[str], center: tuple[float, float],
                     radius_m: float) -> DataFrame:
    """``line_id, category, distance_ft`` of every record of ``categories`` within the radius."""
    chosen = records.where(of_categories(categories) & near(center, radius_m))
    distinct = one_per_line_id(chosen.select("line_id", "category", "x", "y"))
    return with_distance(distinct, center).select("line_id", "category", "distance_ft")


def radius_category_breakdown(records: DataFrame, center: tuple[float, float], radius_m: float
                              ) -> DataFrame:
    """``category, n``: records per lower-cased category within the radius."""
    chosen = records.where(near(center, radius_m)).select("line_id", "category")
    return category_counts(chosen)


def radius_sweep(records: DataFrame, categories: Sequence[str], center: tuple[float, float],
                 radii_m: Sequence[int]) -> DataFrame:
    """``radius_m, n`` for every radius, zeros included, in one pass over the records.

    Each record's distance is computed once; one aggregation counts it under every radius it falls
    within, so the number of radii does not multiply the scan or the shuffle.
    """
    chosen = records.where(of_categories(categories) & F.col("x").isNotNull() & F.col("y").isNotNull())
    distinct = with_distance(one_per_line_id(chosen.select("line_id", "x", "y")), center)
    counts = distinct.agg(*[
        F.count_if(F.col("distance_ft") <= radius_feet(r)).alias(f"r{i}") for i, r in enumerate(radii_m)])
    rows = F.array(*[F.struct(F.lit(int(r)).alias("radius_m"), F.col(f"r{i}").cast("long").alias("n"))
                     for i, r in enumerate(radii_m)])
    return counts.select(F.inline(rows))


def nearest(records: DataFrame, categories: Sequence[str], center: tuple[float, float], k: int
            ) -> DataFrame:
    """``rank, line_id, distance_ft``: the ``k`` closest records, ties broken by line id.

    Sort-and-limit keeps a bounded top-``k`` per task; only those rows are merged and ranked.
    """
    chosen = records.where(of_categories(categories) & F.col("x").isNotNull() & F.col("y").isNotNull())
    distinct = with_distance(one_per_line_id(chosen.select("line_id", "x", "y")), center)
    top = distinct.orderBy("distance_ft", "line_id").limit(k).coalesce(1)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy("distance_ft", "line_id")))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "line_id", "distance_ft")


def coordinate_pair(lon: str = "lon", lat: str = "lat") -> Column:
    """The ``lon,lat`` text of a record, both exactly as written."""
    return F.concat(F.col(lon), F.lit(","), F.col(lat))


def coordinate_pairs(records: DataFrame) -> DataFrame:
    """``line_id, category, coordinates`` for every record with a non-empty lat and lon."""
    chosen = records.where(has_latlon()).select("line_id", "category", "lat", "lon")
    return one_per_line_id(chosen).select("line_id", "category", coordinate_pair().alias("coordinates"))


def repeat_locations(records: DataFrame, k: int = 100) -> DataFrame:
    """``rank, coordinates, n, n_categories``: the ``k`` locations (``lon,lat`` text as written) with
    the most distinct incidents, at least two, ranked by count and then by the pair text.

    Records are de-duplicated by line id, counted per (location, category) and then per location,
    each step with a map-side partial aggregation, so a location holding a large share of the
    records sends one partial row per task. Sort-and-limit keeps a bounded top-``k`` per task.
    """
    pairs = coordinate_pairs(records)
    per_category = pairs.groupBy("coordinates", category_key().alias("category")).agg(
        F.count(F.lit(1)).alias("n"))
    per_location = (per_category.groupBy("coordinates")
                    .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_categories"))
                    .where(F.col("n") >= 2))
    order = [F.col("n").desc(), F.col("coordinates").asc()]
    top = per_location.orderBy(*order).limit(k).coalesce(1)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "coordinates",
                         F.col("n").cast("long").alias("n"),
                         F.col("n_categories").cast("long").alias("n_categories"))


def arrival_lag(records: DataFrame, allowance_hours: float = 6.0, accuracy: int = 10000) -> DataFrame:
    """Per lower-cased category, how long records take to arrive after they occur.

    ``n`` records with an occurrence time, ``n_late`` of them arriving more than ``allowance_hours``
    after occurring, approximate 50th, 90th and 99th percentiles of the delay in hours (bounded
    summaries, rank error about 1/accuracy) and the largest delay. Delays are wall-clock differences,
    so no time zone enters.
    """
    dated = records.where(F.col("occurred").isNotNull()).select(
        "line_id", "category", "occurred", "received_at")
    lag_hours = (F.col("received_at") - F.col("occurred")).cast("interval second").cast("long") / 3600.0
    delays = one_per_line_id(dated).select(category_key().alias("category"), lag_hours.alias("lag"))
    summary = delays.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("lag") > allowance_hours).alias("n_late"),
        F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.max("lag").alias("max_lag_hours"))
    return summary.select("category", "n", F.col("n_late").cast("long").alias("n_late"),
                          F.col("q")[0].alias("p50_lag_hours"), F.col("q")[1].alias("p90_lag_hours"),
                          F.col("q")[2].alias("p99_lag_hours"), "max_lag_hours")


def counts_by_temperature(records: DataFrame, daily_minima: DataFrame, categories: Sequence[str],
                          degrees: int = 5) -> DataFrame:
    """``band_c, n_days, n_assaults, per_day``: incidents of ``categories`` a day at each level of the day's minimum
    temperature, in bands of ``degrees`` Celsius named by their lower end.

    ``daily_minima`` has ``day`` and ``min_temperature`` in tenths of a degree. Days count from the first to the last
    occurrence of any record, those without an incident of ``categories`` too.
    """
    day = F.to_date("occurred")
    span = records.agg(F.min(day).alias("first"), F.max(day).alias("last")).first()
    chosen = one_per_line_id(records.where(of_categories(categories)).select("line_id", day.alias("day")))
    per_day = chosen.groupBy("day").agg(F.count("*").alias("n"))
    band = (F.floor(F.col("min_temperature") / (10 * degrees)) * degrees).cast("int")
    days = daily_minima.where(F.col("day").between(F.lit(span["first"]), F.lit(span["last"]))).join(per_day, "day", "left")
    counts = days.groupBy(band.alias("band_c")).agg(
        F.count("*").alias("n_days"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_assaults"))
    return counts.withColumn("per_day", F.col("n_assaults") / F.col("n_days"))
