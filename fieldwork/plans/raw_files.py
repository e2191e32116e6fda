"""Jobs on raw text files: each takes a file, folder (with its subfolders) or glob, not a folder of tables.

Raw files carry no line ids, so every line counts, repeated ones too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions.geo import FIXED_POINT
from fieldwork.operators import incidents as ops
from fieldwork.operators import kml, text
from fieldwork.plans import incidents, maps
from fieldwork.plans._common import keep, output_dir
from fieldwork.plans.text import DEFAULT_TERM
from fieldwork.sources.incidents import has_latlon, parse_incident_lines
from fieldwork.sources.keyvalue import write_key_values
from fieldwork.sources.kml import write_kml
from fieldwork.sources.text import read_lines
from fieldwork.sources.weather import tagged_lines


def raw_text_report(spark: SparkSession, path: str, term: str = DEFAULT_TERM, output: str | None = None
                    ) -> DataFrame:
    """One row: the six corpus counts and ``n_hits``, the number of lines containing ``term``.

    The matching lines themselves are written as text to ``output``, unchanged and with repeats.
    """
    lines = read_lines(spark, path)
    folder = output_dir(spark, output, "raw_text_hits")
    text.search_lines(lines, term).select("line").write.mode("errorifexists").option("lineSep", "\n").text(folder)
    n_hits = spark.read.option("lineSep", "\n").text(folder).count()
    return text.corpus_profile(lines).withColumn("n_hits", F.lit(n_hits).cast("long"))


def raw_weather_minima(spark: SparkSession, path: str, output: str | None = None,
                       rejects_output: str | None = None) -> DataFrame:
    """``year, min_temperature`` of accepted readings; written as ``year<TAB>minimum`` sorted by year.

    Malformed lines are set aside to ``rejects_output`` as ``source_file, reason, line, n``, ``n`` being how
    often the file holds the line. Both come from one pass over the files.
    """
    lines = read_lines(spark, path).select("line", F.col("_metadata.file_path").alias("source_file"))
    grouped = (tagged_lines(lines)
               .groupBy("year", "source_file", "reason", "line")
               .agg(F.min(F.when(F.col("accepted"), F.col("temperature"))).alias("min_temperature"),
                    F.count(F.lit(1)).alias("n")))
    kept = keep(grouped, spark, "raw_weather")
    (kept.where(F.col("reason").isNotNull()).select("source_file", "reason", "line", "n")
     .write.mode("errorifexists").parquet(output_dir(spark, rejects_output, "raw_weather_rejects")))
    minima = kept.where(F.col("min_temperature").isNotNull()).select("year", "min_temperature")
    write_key_values(minima, output_dir(spark, output, "raw_weather_minima"), "year", "min_temperature")
    return minima


def raw_incident_report(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """``result, n`` of the two incident counts and the two map documents, those with ``n = 0`` left out.

    Each result is written to a folder of its name under ``output``: the counts as ``label<TAB>n``, the maps as
    one KML file each. The raw files are read once; the results share the few records they need.
    """
    folder = output_dir(spark, output, "raw_incident_report")
    near = ops.near(FIXED_POINT, max(incidents.ASSAULT_RADIUS_M, maps.POLYGON_RADIUS_M, maps.POINTS_RADIUS_M))
    needed = ops.of_categories(incidents.ROBBERY_OR_RAPE) | (ops.of_categories([ops.AGGRAVATED_ASSAULT]) & near)
    records = keep(parse_incident_lines(read_lines(spark, path)).where(needed)
                   .select("x", "y", "category", "lat", "lon"), spark, "raw_incidents")

    counts = [
        ops.category_count(records, incidents.ROBBERY_OR_RAPE, incidents.ROBBERY_OR_RAPE_LABEL),
        ops.radius_count(records, [ops.AGGRAVATED_ASSAULT], FIXED_POINT, incidents.ASSAULT_RADIUS_M,
                         incidents.ASSAULT_LABEL),
    ]
    counted = keep(counts[0].union(counts[1]), spark, "raw_incident_counts")
    for label in (incidents.ROBBERY_OR_RAPE_LABEL, incidents.ASSAULT_LABEL):
        write_key_values(counted.where(F.col("label") == label), f"{folder}/{label}", "label", "n")
    results = counted.select(F.col("label").alias("result"), "n")

    for result, build, name, radius_m in (("polygon", kml.kml_polygon, maps.POLYGON_NAME, maps.POLYGON_RADIUS_M),
                                          ("points", kml.kml_points, maps.POINTS_NAME, maps.POINTS_RADIUS_M)):
        chosen = records.where(ops.of_categories([ops.AGGRAVATED_ASSAULT]) & ops.near(FIXED_POINT, radius_m)
                               & has_latlon())
        # The number of each record lets the sort spread one busy location over several tasks.
        pairs = chosen.select(ops.coordinate_pair().alias("coordinates"),
                              F.monotonically_increasing_id().alias("line_id"))
        document = keep(build(pairs, name), spark, result)
        if not document.isEmpty():
            write_kml(document, f"{folder}/{result}")
        results = results.union(document.select(F.lit(result), "n_points"))
    return results
