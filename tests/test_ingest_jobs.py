"""Ingest jobs: idempotent re-runs, files listed twice, rejects kept aside, history skips."""

from __future__ import annotations

import os
import tempfile
from tramclock.sources import feed


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is not None, v) for v in r))


def test_a_small_batch_writes_few_files(spark, sf0001):
    from tramclock.sinks import tables

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        rows = spark.range(400).selectExpr("id", "id % 2 AS hour")
        path = tables.write_version(rows, tempfile.mkdtemp(prefix="few-files-"), ["hour"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(spark.read.parquet(path).inputFiles()) == 2
