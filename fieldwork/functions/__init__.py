"""Column expressions shared by the operators; all run inside Spark's generated code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add column ``name`` computed exactly once per row.

    Catalyst substitutes a plain derived column into every filter that refers to it, so an
    expression such as splitting a line would run once per reference. Producing the value through a
    one-element ``explode`` keeps it a computed column that later filters and projections read. Every
    row is kept, with a null value where ``value`` is null.
    """
    return df.select(*df.columns, F.explode(F.array(value)).alias(name))
