"""Checks of the landed fact table and of the hand-made dimensions the reports join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramclock.functions import epoch_date, epoch_hour, file_stem_epoch
from tramclock.functions.time import LOCAL_SHIFT_S


def scanned_facts(landed: DataFrame, shift_s: int = LOCAL_SHIFT_S) -> DataFrame:
    """Landed fact rows as facts: an empty stop id (read back as null) becomes the empty string and the
    capture time is recovered from the file name. Folder date and hour stay as stored."""
    return landed.select(
        F.coalesce(F.col("stop_id"), F.lit("")).alias("stop_id"),
        "route_id",
        "waiting_time",
        "date",
        "hour",
        (file_stem_epoch(F.col("file_name")) - F.lit(shift_s)).alias("snapshot_ts"),
    )


def partition_inventory(landed: DataFrame) -> DataFrame:
    """Per (date, hour) partition: distinct fact files and rows, repeats included."""
    return landed.groupBy("date", "hour").agg(
        F.count_distinct("file_name").alias("files"), F.count(F.lit(1)).alias("rows")
    )


def misfiled_fact_files(landed: DataFrame) -> DataFrame:
    """Fact files stored under a date or hour folder other than the local time in their name."""
    local = file_stem_epoch(F.col("file_name"))
    per_file = landed.groupBy("file_name", "date", "hour").agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_file.select(
            "file_name", "date", "hour",
            epoch_date(local).alias("expected_date"), epoch_hour(local).alias("expected_hour"), "rows",
        )
        .filter((F.col("date") != F.col("expected_date")) | (F.col("hour") != F.col("expected_hour")))
    )


def late_fact_files(writes: DataFrame, shift_s: int = LOCAL_SHIFT_S) -> DataFrame:
    """Writes of fact files (file_name, stored_ts) after the clock hour in their name had closed, with the delay."""
    stem = file_stem_epoch(F.col("file_name"))
    closed = (F.floor(stem / 3600) + 1) * 3600 - shift_s
    late_us = F.unix_micros("stored_ts") - closed * 1_000_000
    return writes.where(late_us > 0).select(
        "file_name", epoch_date(stem).alias("date"), epoch_hour(stem).alias("hour"), "stored_ts",
        F.floor(late_us / 1_000_000).cast("long").alias("delay"),
    )


def unknown_keys(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Fact keys (non-null) with no row in the dimension, and their fact row counts."""
    counts = facts.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(dimension.select(key).distinct(), key, "left_anti")


def key_conflicts(dimension: DataFrame, key: str, name: str) -> DataFrame:
    """Keys listed more than once: copies is the row count, variants the number of distinct rows."""
    copies = dimension.groupBy(key).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    variants = dimension.dropDuplicates().groupBy(key).agg(F.count(F.lit(1)).alias("variants"))
    return copies.join(variants, key, "inner").select(
        F.lit(name).alias("dimension"), F.col(key).cast("string").alias("key"), "copies", "variants"
    )


def dimension_key_conflicts(locations: DataFrame, routes: DataFrame) -> DataFrame:
    """Duplicate keys of both dimensions in one result (route ids as decimal text)."""
    return key_conflicts(locations, "stop_id", "locations").unionByName(key_conflicts(routes, "route_id", "routes"))
