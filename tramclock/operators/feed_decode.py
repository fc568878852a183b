"""Flat view of decoded feed entities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def entity_view(entities: DataFrame) -> DataFrame:
    """One row per entity: trip descriptor fields and the stop updates in array order."""
    trip = F.col("trip_update.trip")
    updates = F.transform(
        F.coalesce(F.col("trip_update.stop_time_update"), F.array()),
        lambda u: F.struct(
            u["stop_sequence"].alias("stop_sequence"),
            u["stop_id"].alias("stop_id"),
            u["arrival"]["time"].alias("arrival_time"),
            u["departure"]["time"].alias("departure_time"),
            u["schedule_relationship"].alias("schedule_relationship"),
        ),
    )
    return entities.select(
        "file_name",
        "snapshot_ts",
        "feed_ts",
        "entity_id",
        "is_deleted",
        F.col("trip_update").isNotNull().alias("has_trip_update"),
        trip["trip_id"].alias("trip_id"),
        trip["route_id"].alias("route_id"),
        trip["direction_id"].alias("direction_id"),
        trip["schedule_relationship"].alias("trip_schedule_relationship"),
        updates.alias("updates"),
    )
