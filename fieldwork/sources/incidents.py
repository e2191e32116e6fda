"""Tab-separated police incident lines to typed incident records.

Fields of a line, split at TAB with empty fields kept (0-based): 0 ``x`` and 1 ``y`` planar feet,
2 occurrence time ``YYYY-MM-DDTHH:MM:SS``, 4 offense category, 7 latitude and 8 longitude as text.
A line with fewer than five fields, or the header line, is set aside with a reason instead of failing
the job; rows sharing a ``line_id`` are one record delivered again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions import with_once

# A whole field that is a decimal number: optional sign, digits, optional point and digits.
DECIMAL_PATTERN = "^[+-]?[0-9]+(\\.[0-9]+)?$"
# Occurrence time as written in field 2.
OCCURRED_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
# The header line has 'X' in field 0 and 'OFFENSE' in field 4.
HEADER_X = "X"
HEADER_CATEGORY = "OFFENSE"
# Reasons a line is set aside, in the order they are tested.
REJECT_REASONS = ("short", "header", "no_xy", "no_latlon")

RECORD_COLUMNS = ("line_id", "x", "y", "occurred", "category", "lat", "lon", "received_at")


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def _wall_clock(text: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` as a timestamp without time zone; null for an impossible date.

    Built from its fields, so no session time zone (and no daylight-saving gap) shifts the value.
    """
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    return F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                    part(18, 2))


def _decimal(field: Column) -> Column:
    return F.when(field.rlike(DECIMAL_PATTERN), field.try_cast("double"))


def with_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_fields`` (the TAB-split line, empty fields kept) and ``reason`` (null when usable)."""
    lines = with_once(lines, "_fields", F.split(F.col(line_col), "\t", -1))
    fields = F.col("_fields")
    n = F.size(fields)
    f0, f1, f4, f7, f8 = (_field(fields, i) for i in (0, 1, 4, 7, 8))
    reason = (F.when(n < 5, F.lit("short"))
              .when((f0 == HEADER_X) & (f4 == HEADER_CATEGORY), F.lit("header"))
              .when(_decimal(f0).isNull() | _decimal(f1).isNull(), F.lit("no_xy"))
              .when((n < 9) | (f7 == "") | (f8 == ""), F.lit("no_latlon")))
    return lines.withColumn("reason", reason)


def parse_incident_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed records for every usable line, copies not yet removed.

    Keeps every input column except the line itself. Lines that are short or a header are left out;
    lines with unusable coordinates are kept with null ``x``/``y`` or ``lat``/``lon``.
    """
    df = with_fields(lines, line_col)
    fields = F.col("_fields")
    occurred_text = _field(fields, 2)
    typed = (df.where(~F.coalesce(F.col("reason").isin("short", "header"), F.lit(False)))
             .withColumn("x", _decimal(_field(fields, 0)))
             .withColumn("y", _decimal(_field(fields, 1)))
             .withColumn("occurred", F.when(occurred_text.rlike(OCCURRED_PATTERN),
                                            _wall_clock(occurred_text)))
             .withColumn("category", _field(fields, 4))
             .withColumn("lat", _field(fields, 7))
             .withColumn("lon", _field(fields, 8)))
    return typed.drop("_fields", "reason", line_col)


def one_per_line_id(df: DataFrame) -> DataFrame:
    """Keep one row per ``line_id``.

    Rows sharing a line id are identical copies, and every other column is derived from the row, so
    removing repeated rows keeps exactly one row per line id. ``distinct`` runs as a hash aggregation
    with a map-side partial step: a line id delivered many times is reduced inside each task before
    anything is shuffled. Select only the columns a job needs first, so only those are shuffled.
    """
    return df.distinct()


def parse_incidents(lines: DataFrame) -> DataFrame:
    """The typed incident table: one row per usable ``line_id``."""
    return one_per_line_id(parse_incident_lines(lines).select(*RECORD_COLUMNS))


def incident_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot be counted or mapped, one per ``line_id``, with the first reason that applies."""
    df = with_fields(lines).where(F.col("reason").isNotNull())
    return one_per_line_id(df.select("line_id", "source_file", "reason", "line"))


def tagged_records(lines: DataFrame) -> DataFrame:
    """Both outputs of parsing in one pass, copies not yet removed.

    ``outcome`` is ``record`` for a usable line (the typed columns are set) and ``reject`` for a line
    with a reason; a line whose coordinates or location are unusable is both. Written with
    ``partitionBy("outcome")`` this gives the typed table and the reject table from a single read of
    the lines.
    """
    df = with_fields(lines)
    fields = F.col("_fields")
    is_record = ~F.coalesce(F.col("reason").isin("short", "header"), F.lit(False))
    outcomes = F.filter(F.array(F.when(is_record, F.lit("record")),
                                F.when(F.col("reason").isNotNull(), F.lit("reject"))),
                        lambda o: o.isNotNull())
    typed = df.select(
        "line_id", "source_file", "line", "reason", "received_at",
        F.when(is_record, _decimal(_field(fields, 0))).alias("x"),
        F.when(is_record, _decimal(_field(fields, 1))).alias("y"),
        F.when(is_record & _field(fields, 2).rlike(OCCURRED_PATTERN),
               _wall_clock(_field(fields, 2))).alias("occurred"),
        F.when(is_record, _field(fields, 4)).alias("category"),
        F.when(is_record, _field(fields, 7)).alias("lat"),
        F.when(is_record, _field(fields, 8)).alias("lon"),
        F.explode(outcomes).alias("outcome"))
    # Only rejects carry the raw text, so good records travel and are stored without it.
    raw = {c: F.when(F.col("outcome") == "reject", F.col(c)) for c in ("source_file", "line", "reason")}
    return typed.withColumns(raw)


def records_and_rejects(lines: DataFrame) -> DataFrame:
    """Both outputs of parsing, one row per ``line_id`` and outcome (see :func:`tagged_records`)."""
    return one_per_line_id(tagged_records(lines))


def has_xy(records: DataFrame) -> Column:
    return F.col("x").isNotNull() & F.col("y").isNotNull()


def has_latlon(records: DataFrame | None = None) -> Column:
    return (F.coalesce(F.col("lat"), F.lit("")) != "") & (F.coalesce(F.col("lon"), F.lit("")) != "")


def fail_on(df: DataFrame, bad: Column, message: str) -> DataFrame:
    """Keep every row, but fail the task on the first row where ``bad`` holds.

    The check sits in a filter, so column pruning cannot drop it.
    """
    return df.where(F.when(bad, F.raise_error(F.lit(message))).otherwise(F.lit(True)))


def read_incidents(spark: SparkSession, path: str, on_malformed: str = "fail") -> DataFrame:
    """Tab-separated incident text files as typed records ``x, y, category, lat, lon``.

    A line with fewer than five fields is malformed: ``on_malformed='fail'`` stops the job on it (fail
    fast, the default for raw files), ``'drop'`` leaves it out. Unparsable coordinates become null.
    """
    lines = with_once(spark.read.text(path).withColumnRenamed("value", "line"), "_fields",
                      F.split(F.col("line"), "\t", -1))
    fields = F.col("_fields")
    if on_malformed == "fail":
        lines = fail_on(lines, F.size(fields) < 5, "incident line with fewer than 5 fields")
    elif on_malformed != "drop":
        raise ValueError("on_malformed must be 'fail' or 'drop'")
    usable = lines.where(F.size(fields) >= 5)
    return usable.select(_decimal(_field(fields, 0)).alias("x"), _decimal(_field(fields, 1)).alias("y"),
                         _field(fields, 4).alias("category"), _field(fields, 7).alias("lat"),
                         _field(fields, 8).alias("lon"))
