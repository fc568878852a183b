"""From feed entities to nearest-vehicle waits.

Input is the decoded entity form (``schemas.FEED_ENTITIES``): one row per feed entity, possibly with
identical copies of a snapshot. The nearest wait of a stop and route is a minimum, which copies cannot
change, so the fact path needs no de-duplication; row-level outputs drop copies on their narrow key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tramclock.functions import int32_from_text, local_date, local_hour

# Accepted waits lie strictly between these bounds, in seconds: a vehicle already at the stop or one
# predicted five or more hours ahead is not a wait.
MIN_WAIT_EXCLUSIVE = 0
MAX_WAIT_EXCLUSIVE = 18000


def accepted_wait(wait: Column) -> Column:
    """True for a wait inside the accepted range, both ends excluded."""
    return (wait > MIN_WAIT_EXCLUSIVE) & (wait < MAX_WAIT_EXCLUSIVE)


def with_trip_update(entities: DataFrame) -> DataFrame:
    """Entities that carry a trip update; vehicle-only entities are dropped."""
    return entities.filter(F.col("trip_update").isNotNull())


def update_count() -> Column:
    """Number of stop updates of an entity, read from one narrow field of the array."""
    return F.coalesce(F.size("trip_update.stop_time_update.stop_sequence"), F.lit(0)).cast("int")


def trip_update_entities(entities: DataFrame) -> DataFrame:
    """One row per (file_name, entity_id) with a trip update and its trip descriptor, as text."""
    trip = F.col("trip_update.trip")
    return (
        with_trip_update(entities)
        .select(
            "file_name",
            "entity_id",
            "snapshot_ts",
            trip["trip_id"].alias("trip_id"),
            trip["route_id"].alias("route_id"),
            trip["direction_id"].alias("direction_id"),
            trip["schedule_relationship"].alias("schedule_relationship"),
            update_count().alias("n_updates"),
        )
        .dropDuplicates(["file_name", "entity_id"])
    )


# Stop-update fields by the name operators use for them, as paths inside each stop_time_update element.
UPDATE_FIELDS = {
    "stop_sequence": "stop_sequence",
    "stop_id": "stop_id",
    "arrival_time": "arrival.time",
    "arrival_delay": "arrival.delay",
    "departure_time": "departure.time",
    "relationship": "schedule_relationship",
}


def exploded_updates(entities: DataFrame, fields: list[str], *extra: Column) -> DataFrame:
    """Stop time updates in array order with their 0-based position ``pos``; the requested fields are
    the columns of struct ``u``. Empty or absent arrays give no rows.

    Each field is taken from the array as an array of its own (``stop_time_update.arrival.time``) and
    the arrays are zipped again, so the Parquet scan reads only those nested fields.
    """
    parts = [F.col(f"trip_update.stop_time_update.{UPDATE_FIELDS[f]}").alias(f) for f in fields]
    narrow = entities.select(
        "snapshot_ts",
        "entity_id",
        F.col("trip_update.trip.route_id").alias("route_text"),
        *extra,
        F.arrays_zip(*parts).alias("updates"),
    )
    kept = [c for c in narrow.columns if c != "updates"]
    return narrow.select(*kept, F.posexplode("updates").alias("pos", "u"))


def stop_updates(entities: DataFrame) -> DataFrame:
    """One row per stop time update with its array position; route_id stays text."""
    return (
        exploded_updates(entities, ["stop_sequence", "stop_id", "arrival_time", "departure_time"])
        .select(
            "snapshot_ts",
            "entity_id",
            F.col("pos").cast("int").alias("pos"),
            F.col("route_text").alias("route_id"),
            F.col("u.stop_sequence").alias("stop_sequence"),
            F.col("u.stop_id").alias("stop_id"),
            F.col("u.arrival_time").alias("arrival_time"),
            F.col("u.departure_time").alias("departure_time"),
        )
        .dropDuplicates(["snapshot_ts", "entity_id", "pos"])
    )


def waits(entities: DataFrame, bounded: bool = True, *extra: Column) -> DataFrame:
    """Candidate waits before de-duplication.

    Each trip's update at array position 0 is skipped (array order, never stop_sequence): the first
    prediction of a trip is too optimistic. wait = arrival time - snapshot time, an absent arrival or
    time counting as 0. Only trips whose route id is a 32-bit integer qualify. With ``bounded`` the
    wait must lie in the accepted range; without it every wait counts, as the older ingest did.
    """
    rows = (
        exploded_updates(entities, ["stop_id", "arrival_time"], *extra)
        .filter(F.col("pos") >= 1)
        .withColumn("route_id", int32_from_text(F.col("route_text")))
        .filter(F.col("route_id").isNotNull())
        .withColumn("waiting_time", F.coalesce(F.col("u.arrival_time"), F.lit(0)) - F.col("snapshot_ts"))
    )
    if bounded:
        rows = rows.filter(accepted_wait(F.col("waiting_time")))
    return rows.withColumn("stop_id", F.coalesce(F.col("u.stop_id"), F.lit("")))


def candidate_waits(entities: DataFrame) -> DataFrame:
    """One row per accepted candidate wait, keyed by (snapshot_ts, entity_id, pos)."""
    return (
        waits(entities)
        .select(
            "snapshot_ts", "entity_id", F.col("pos").cast("int").alias("pos"), "stop_id", "route_id", "waiting_time"
        )
        .dropDuplicates(["snapshot_ts", "entity_id", "pos"])
    )


def nearest_waits(entities: DataFrame, bounded: bool = True) -> DataFrame:
    """The least wait per (snapshot_ts, stop_id, route_id) over all trips and directions.

    Stop and route are separate grouping columns, so stop 1 on route 11 never merges with stop 11 on
    route 1. The minimum is computed partially on each partition before the shuffle.
    """
    return (
        waits(entities, bounded)
        .groupBy("snapshot_ts", "stop_id", "route_id")
        .agg(F.min("waiting_time").alias("waiting_time"))
    )


def wait_facts(entities: DataFrame, shift_s: int | None = None) -> DataFrame:
    """Nearest waits with the local date and hour partition they are stored under."""
    kwargs = {} if shift_s is None else {"shift_s": shift_s}
    ts = F.col("snapshot_ts")
    return nearest_waits(entities).select(
        "snapshot_ts",
        "stop_id",
        "route_id",
        "waiting_time",
        local_date(ts, **kwargs).alias("date"),
        local_hour(ts, **kwargs).alias("hour"),
    )


def route_id_rejects(entities: DataFrame) -> DataFrame:
    """Trip-update entities whose route id is not a 32-bit integer, with the text as given."""
    route_text = F.col("trip_update.trip.route_id")
    return (
        with_trip_update(entities)
        .filter(int32_from_text(route_text).isNull())
        .select("snapshot_ts", "entity_id", route_text.alias("route_id"))
        .dropDuplicates(["snapshot_ts", "entity_id"])
    )
