"""Helpers shared by the jobs: input tables, output folders and reference SQL."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from fieldwork.sources.tables import fresh_dir, materialize, read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def output_dir(spark: SparkSession, output: str | None, label: str) -> str:
    """The caller's output folder, or a fresh one under the shared work folder."""
    return output if output else fresh_dir(spark, label)


def keep(df: DataFrame, spark: SparkSession, label: str) -> DataFrame:
    """Materialise a result that is both written and returned, so it is computed once."""
    return materialize(df, fresh_dir(spark, f"{label}-result"))


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the job ``name`` returns, over views named after the tables."""
    return resources.files("fieldwork.plans").joinpath(f"{name}.sql").read_text()
