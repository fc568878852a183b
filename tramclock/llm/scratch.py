"""Intermediate tables in the shared folder, which also cut a plan's lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tramclock.runtime import new_run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under the cluster's shared checkpoint folder and read it back from there."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
