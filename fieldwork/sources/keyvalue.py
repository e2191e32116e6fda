"""``key<TAB>value`` text output, as written by the counting jobs, and reading it back.

Keys are written raw: not quoted, escaped or trimmed, so a key may be empty, a space or a tab.
Reading splits each line at its last TAB.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LAST_TAB = "(?s)\\A(.*)\\t([^\\t]*)\\z"


def key_value_text(key: str | Column, value: str | Column | None = None) -> Column:
    """The written line: the key, one TAB, then the value as text (nothing when ``value`` is None)."""
    key_col = F.col(key) if isinstance(key, str) else key
    if value is None:
        value_col = F.lit("")
    else:
        value_col = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.concat(key_col, F.lit("\t"), value_col)


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Order rows by ``key`` in UTF-8 byte order (Spark's binary string order)."""
    return df.orderBy(F.col(key))


def write_key_values(df: DataFrame, path: str, key: str, value: str | None = None,
                     sort: bool = True) -> None:
    """Write ``key<TAB>value`` lines to a new folder, refusing a folder that already exists.

    With ``sort`` the lines are in ascending UTF-8 byte order of the key across the part files, in
    part-file name order (a range-partitioned sort, not a single task).
    """
    out = sort_by_key(df, key) if sort else df
    (out.select(key_value_text(key, value).alias("value"))
        .write.mode("errorifexists").option("lineSep", "\n").text(path))


def read_key_values(spark: SparkSession, path: str, value_type: str = "bigint") -> DataFrame:
    """Rows ``key, value`` of written ``key<TAB>value`` text, split at the last TAB of each line."""
    raw = spark.read.option("lineSep", "\n").text(path)
    return raw.select(F.regexp_extract("value", _LAST_TAB, 1).alias("key"),
                      F.regexp_extract("value", _LAST_TAB, 2).try_cast(value_type).alias("value"))
