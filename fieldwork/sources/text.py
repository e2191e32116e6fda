"""Line corpora: text files read as lines, and whole uploaded documents split into numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions.text import body_lines


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row (``line``) per line of a text file, folder or glob; blank lines are rows.

    Files in subfolders are read too. Lines end at LF, CR or CRLF and a final ending adds no row.
    """
    return spark.read.option("recursiveFileLookup", "true").text(path).withColumnRenamed("value", "line")


def split_documents(files: DataFrame, body_col: str = "body", id_cols: tuple[str, ...] = ("file_id",)
                    ) -> DataFrame:
    """One row per line of each body: ``*id_cols, line_no`` (1-based) and ``line``.

    A line ends at LF, CR or CRLF; a final ending starts no extra line and an empty body has no lines.
    Each body is one row, so the split runs inside the task that reads it, without a shuffle.
    """
    exploded = files.select(*id_cols, F.posexplode(body_lines(F.col(body_col))).alias("pos", "line"))
    return exploded.select(*id_cols, (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def split_lines(df: DataFrame, col: str = "text") -> DataFrame:
    """Replace a column holding whole documents by one row per line (``line``), other columns kept.

    Lines end at LF, CR or CRLF and a final ending adds no row, as when the text is read as lines.
    """
    others = [c for c in df.columns if c != col]
    return df.select(*others, F.explode(body_lines(F.col(col))).alias("line"))
