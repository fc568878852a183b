"""Parquet tables of a table folder, one file or directory per table: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a table folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
