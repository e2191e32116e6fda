"""Fixed-width weather observation lines to typed readings.

Positions, 0-based and end exclusive: [4,15) station, [15,19) year, [19,21) month, [21,23) day,
[23,27) time of day as HHmm, [87,92) air temperature in tenths of a degree Celsius with an optional
sign, [92] its quality code. A reading of 9999 means missing; quality codes 0, 1, 4, 5 and 9 are accepted. A line shorter than 93 characters or
with a malformed temperature is set aside with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions import with_once
from fieldwork.sources.incidents import fail_on, one_per_line_id

# The missing-reading sentinel and the accepted quality codes.
MISSING_TEMPERATURE = 9999
ACCEPTED_QUALITIES = ("0", "1", "4", "5", "9")
# Shortest usable line: everything up to and including the quality code at position 92.
MIN_LINE_LENGTH = 93
# Temperature field: a sign or digit, then four digits.
TEMPERATURE_PATTERN = "^[-+0-9][0-9]{4}$"
MONTH_PATTERN = "^[0-9]{2}$"
# Observation date and hour: [15,23) yyyyMMdd and [23,25) the hour of the HHmm time field.
HOUR_PATTERN = "^[0-9]{10}$"

READING_COLUMNS = ("line_id", "station", "year", "month", "temperature", "quality", "accepted")


def with_reason(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_text`` (the line without one trailing CR) and ``reason`` (null for a well-formed line)."""
    lines = with_once(lines, "_text", F.regexp_replace(F.col(line_col), "\\r\\z", ""))
    text = F.col("_text")
    temperature = F.substring(text, 88, 5)
    reason = (F.when(F.length(text) < MIN_LINE_LENGTH, F.lit("short"))
              .when(~temperature.rlike(TEMPERATURE_PATTERN), F.lit("bad_temperature")))
    return lines.withColumn("reason", reason)


def observed_hour(text: Column) -> Column:
    """``yyyyMMddHH`` of the observation when the date is a real calendar date and the hour is 00 to
    23, else null. Kept as text so no time zone can move an hour."""
    digits = F.substring(text, 16, 10)
    day = F.concat_ws("-", F.substring(text, 16, 4), F.substring(text, 20, 2), F.substring(text, 22, 2))
    valid = (digits.rlike(HOUR_PATTERN) & day.try_cast("date").isNotNull()
             & (F.substring(text, 24, 2) <= F.lit("23")))
    return F.when(valid, digits)


def observed_day(text: Column) -> Column:
    """The date of the observation; null when it is not a real calendar date."""
    day = F.concat_ws("-", F.substring(text, 16, 4), F.substring(text, 20, 2), F.substring(text, 22, 2))
    return F.when(F.substring(text, 16, 8).rlike("^[0-9]{8}$"), day.try_cast("date"))


def parse_weather_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed readings of every well-formed line, copies not yet removed; other input columns kept.
    Besides the reading columns each row carries ``hour`` and ``day`` (see :func:`observed_hour` and
    :func:`observed_day`)."""
    df = with_reason(lines, line_col).where(F.col("reason").isNull())
    text = F.col("_text")
    month = F.substring(text, 20, 2)
    quality = F.substring(text, 93, 1)
    temperature = F.substring(text, 88, 5).try_cast("int")
    return (df.withColumn("station", F.substring(text, 5, 11))
              .withColumn("year", F.substring(text, 16, 4))
              .withColumn("month", F.when(month.rlike(MONTH_PATTERN), month.cast("int")))
              .withColumn("temperature", temperature)
              .withColumn("quality", quality)
              .withColumn("accepted", (temperature != MISSING_TEMPERATURE)
                          & quality.isin(*ACCEPTED_QUALITIES))
              .withColumn("hour", observed_hour(text))
              .withColumn("day", observed_day(text))
              .drop("_text", "reason", line_col))


def parse_weather(lines: DataFrame) -> DataFrame:
    """The typed readings table: one row per well-formed ``line_id``."""
    return one_per_line_id(parse_weather_lines(lines).select(*READING_COLUMNS))


def tagged_lines(lines: DataFrame) -> DataFrame:
    """Every line, copies included, as a reading or a reject: ``outcome`` is ``reading`` for a well-formed
    line (typed columns set) and ``reject`` for a malformed one (``reason``, ``line`` and ``source_file``
    set). Lines of raw files carry no ``line_id``."""
    df = with_reason(lines)
    ok = F.col("reason").isNull()
    text = F.col("_text")
    month = F.substring(text, 20, 2)
    quality = F.substring(text, 93, 1)
    temperature = F.substring(text, 88, 5).try_cast("int")
    typed = df.select(
        *[c for c in ("line_id",) if c in lines.columns], "source_file", "line", "reason",
        F.when(ok, F.substring(text, 5, 11)).alias("station"),
        F.when(ok, F.substring(text, 16, 4)).alias("year"),
        F.when(ok & month.rlike(MONTH_PATTERN), month.cast("int")).alias("month"),
        F.when(ok, temperature).alias("temperature"),
        F.when(ok, quality).alias("quality"),
        F.when(ok, (temperature != MISSING_TEMPERATURE) & quality.isin(*ACCEPTED_QUALITIES)).alias("accepted"),
        F.when(ok, F.lit("reading")).otherwise(F.lit("reject")).alias("outcome"))
    # Only rejects carry the raw text, so good records travel and are stored without it.
    raw = {c: F.when(F.col("outcome") == "reject", F.col(c)) for c in ("source_file", "line", "reason")}
    return typed.withColumns(raw)


def readings_and_rejects(lines: DataFrame) -> DataFrame:
    """Both outputs of parsing in one pass, one row per ``line_id`` (see :func:`tagged_lines`). Written
    with ``partitionBy("outcome")`` this gives both tables from a single read of the lines."""
    return one_per_line_id(tagged_lines(lines))


def accepted_readings(lines: DataFrame) -> DataFrame:
    """Accepted readings (not missing, accepted quality), copies not yet removed."""
    return parse_weather_lines(lines).where(F.col("accepted"))


def weather_rejects(lines: DataFrame) -> DataFrame:
    """Malformed lines, one per ``line_id``, with reason ``short`` or ``bad_temperature``."""
    df = with_reason(lines).where(F.col("reason").isNotNull())
    return one_per_line_id(df.select("line_id", "source_file", "reason", "line"))


def read_weather(spark: SparkSession, path: str, on_malformed: str = "fail") -> DataFrame:
    """Fixed-width weather text files as ``year, temperature, quality`` readings.

    A malformed line (short, or a temperature that is not a sign or digit and four digits) stops the
    job with ``on_malformed='fail'`` (fail fast, the default for raw files) or is left out with ``'drop'``.
    """
    lines = with_reason(spark.read.text(path).withColumnRenamed("value", "line"))
    if on_malformed == "fail":
        lines = fail_on(lines, F.col("reason").isNotNull(), "malformed weather line")
    elif on_malformed != "drop":
        raise ValueError("on_malformed must be 'fail' or 'drop'")
    text = F.col("_text")
    return lines.where(F.col("reason").isNull()).select(
        F.substring(text, 16, 4).alias("year"),
        F.substring(text, 88, 5).try_cast("int").alias("temperature"),
        F.substring(text, 93, 1).alias("quality"))


def valid_readings(df: DataFrame, missing: int = MISSING_TEMPERATURE,
                   qualities: str | tuple[str, ...] = ACCEPTED_QUALITIES) -> DataFrame:
    """Readings that are not the missing sentinel and carry an accepted quality code."""
    return df.where((F.col("temperature") != missing) & F.col("quality").isin(*list(qualities)))
