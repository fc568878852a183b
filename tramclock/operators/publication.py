"""Routing of staged report files to their stable public names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Folder-name tests and the public name each maps to, in the order they are tried: the first test
# whose text occurs in the key wins, so longer names come before their prefixes.
ROUTING_RULES = [
    ("average_waiting_minutes_last_week", "average_waiting_minutes_last_week"),
    ("average_waiting_minutes", "average_waiting_time_minutes.csv"),
    ("average_waiting_over_the_day", "average_waiting_over_the_day.csv"),
    ("longest_waiting_time", "longest_waiting_time.csv"),
    ("average_waiting_by_location_by_routes", "average_waiting_by_location_by_routes.csv"),
    ("average_waiting_by_location", "average_waiting_by_location.csv"),
]

# Only object-created events for keys under this prefix and with this suffix fire publication.
STAGED_PREFIX = "results/"
STAGED_SUFFIX = ".csv"


def fires(key: Column) -> Column:
    """True for keys of staged report files: under results/ and ending in .csv."""
    return key.startswith(STAGED_PREFIX) & key.endswith(STAGED_SUFFIX)


def published_name(key: Column) -> Column:
    """The public name of a firing key (first matching test, case-sensitive); null when none matches."""
    expr = None
    for needle, name in ROUTING_RULES:
        expr = F.when(key.contains(needle), name) if expr is None else expr.when(key.contains(needle), name)
    return F.when(fires(key), expr)


def report_routing(events: DataFrame) -> DataFrame:
    """Each distinct staged-file event with whether it fires and the public name it maps to."""
    return events.select("bucket", "key", "event_ts").distinct().select(
        "bucket",
        "key",
        "event_ts",
        fires(F.col("key")).alias("fires"),
        published_name(F.col("key")).alias("published_name"),
    )


def latest_per_name(events: DataFrame) -> DataFrame:
    """Per public name, the mapped event with the greatest event_ts (then bucket, then key)."""
    routed = report_routing(events).filter(F.col("published_name").isNotNull())
    return routed.groupBy("published_name").agg(F.max(F.struct("event_ts", "bucket", "key")).alias("e")).select(
        "published_name",
        F.col("e.bucket").alias("bucket"),
        F.col("e.key").alias("key"),
        F.col("e.event_ts").alias("event_ts"),
    )
