"""Feed-quality and service measures over decoded feed entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tramclock.functions import int32_from_text, local_date, local_hour
from tramclock.operators.waits import exploded_updates, update_count, waits, with_trip_update


def _entity_rows(entities: DataFrame) -> DataFrame:
    """Narrow per-entity rows with copies of a snapshot dropped."""
    return entities.select(
        "file_name",
        "entity_id",
        "snapshot_ts",
        "feed_ts",
        "landed_ts",
        F.col("trip_update").isNotNull().alias("has_trip"),
        F.col("vehicle_position").isNotNull().alias("has_vehicle"),
        update_count().alias("n_updates"),
    ).dropDuplicates(["file_name", "entity_id"])


def _landed_delay_s(snapshot_ts, landed_ts):
    # Whole seconds from capture to landing, rounded down.
    return F.floor(F.unix_micros(landed_ts) / 1_000_000).cast("bigint") - snapshot_ts


def snapshot_health(entities: DataFrame) -> DataFrame:
    """Per landed snapshot file: entity and update counts, header clock lag and landing delay."""
    per_file = _entity_rows(entities).groupBy("file_name").agg(
        F.max("snapshot_ts").alias("snapshot_ts"),
        F.count(F.lit(1)).alias("entities"),
        F.count(F.when(F.col("has_trip"), 1)).alias("trip_entities"),
        F.count(F.when(F.col("has_vehicle"), 1)).alias("vehicle_entities"),
        F.sum("n_updates").cast("bigint").alias("updates"),
        F.max("feed_ts").alias("feed_ts"),
        F.min("landed_ts").alias("landed_ts"),
    )
    return per_file.select(
        "file_name",
        "snapshot_ts",
        "entities",
        "trip_entities",
        "vehicle_entities",
        "updates",
        (F.col("snapshot_ts") - F.col("feed_ts")).alias("header_lag"),
        _landed_delay_s(F.col("snapshot_ts"), F.col("landed_ts")).alias("landing_delay"),
    )


def late_snapshots(entities: DataFrame, threshold_s: int = 600) -> DataFrame:
    """Snapshot files that landed more than threshold_s seconds after capture, with their own hour."""
    per_file = entities.groupBy("file_name").agg(
        F.max("snapshot_ts").alias("snapshot_ts"), F.min("landed_ts").alias("landed_ts")
    )
    delay = _landed_delay_s(F.col("snapshot_ts"), F.col("landed_ts"))
    return per_file.select(
        "file_name",
        "snapshot_ts",
        "landed_ts",
        delay.alias("delay"),
        local_date(F.col("snapshot_ts")).alias("date"),
        local_hour(F.col("snapshot_ts")).alias("hour"),
    ).filter(F.col("delay") > threshold_s)


def duplicate_snapshots(entities: DataFrame) -> DataFrame:
    """Snapshot files delivered more than once: copies is the most rows sharing one entity_id."""
    return (
        entities.groupBy("file_name", "entity_id")
        .agg(F.count(F.lit(1)).alias("c"))
        .groupBy("file_name")
        .agg(F.max("c").alias("copies"))
        .filter(F.col("copies") > 1)
    )


def stop_sequence_disorder(entities: DataFrame) -> DataFrame:
    """Trip updates whose non-null stop_sequence values are not strictly ascending in array order."""
    seqs = F.filter("trip_update.stop_time_update.stop_sequence", lambda s: s.isNotNull())
    rows = with_trip_update(entities).select(
        "snapshot_ts",
        "entity_id",
        F.col("trip_update.trip.trip_id").alias("trip_id"),
        update_count().alias("n_updates"),
        seqs.alias("seqs"),
    )
    disordered = F.when(
        F.size("seqs") >= 2,
        F.exists(
            F.sequence(F.lit(2), F.size("seqs")),
            lambda i: F.element_at("seqs", i) <= F.element_at("seqs", i - 1),
        ),
    ).otherwise(F.lit(False))
    return (
        rows.filter(disordered)
        .select("snapshot_ts", "entity_id", "trip_id", "n_updates")
        .dropDuplicates(["snapshot_ts", "entity_id"])
    )


def avg_wait_by_route_direction(entities: DataFrame) -> DataFrame:
    """Mean nearest wait per route and travel direction (null is its own direction)."""
    nearest = (
        waits(entities, True, F.col("trip_update.trip.direction_id").alias("direction_id"))
        .groupBy("snapshot_ts", "stop_id", "route_id", "direction_id")
        .agg(F.min("waiting_time").alias("w"))
    )
    return nearest.groupBy("route_id", "direction_id").agg(
        F.avg("w").alias("waiting_time"), F.count(F.lit(1)).alias("n")
    )


def headways(entities: DataFrame) -> DataFrame:
    """Mean predicted spacing between consecutive vehicles of a route at a stop.

    The consecutive differences of a group's sorted arrival times sum to its latest minus its earliest
    arrival, over count - 1 gaps, so no sort is needed: one aggregate per stop and route, then one per
    route.
    """
    candidates = (
        waits(entities)
        .select("snapshot_ts", "entity_id", "pos", "stop_id", "route_id", "waiting_time")
        .dropDuplicates(["snapshot_ts", "entity_id", "pos"])
    )
    per_stop = candidates.groupBy("snapshot_ts", "stop_id", "route_id").agg(
        (F.max("waiting_time") - F.min("waiting_time")).alias("span"), (F.count(F.lit(1)) - 1).alias("gaps")
    )
    return (
        per_stop.filter(F.col("gaps") > 0)
        .groupBy("route_id")
        .agg((F.sum("span") / F.sum("gaps")).alias("headway"), F.sum("gaps").alias("n"))
    )


def delay_by_route(entities: DataFrame) -> DataFrame:
    """Mean reported arrival delay per route, every stop update counting (position 0 included)."""
    rows = (
        exploded_updates(entities, ["arrival_delay"])
        .withColumn("route_id", int32_from_text(F.col("route_text")))
        .filter(F.col("route_id").isNotNull() & F.col("u.arrival_delay").isNotNull())
        .select("snapshot_ts", "entity_id", "pos", "route_id", F.col("u.arrival_delay").alias("delay"))
        .dropDuplicates(["snapshot_ts", "entity_id", "pos"])
    )
    return rows.groupBy("route_id").agg(F.avg("delay").alias("delay"), F.count(F.lit(1)).alias("n"))


def _routed_trips(entities: DataFrame) -> DataFrame:
    trip = F.col("trip_update.trip")
    return (
        with_trip_update(entities)
        .select(
            "snapshot_ts",
            trip["trip_id"].alias("trip_id"),
            int32_from_text(trip["route_id"]).alias("route_id"),
            trip["schedule_relationship"].alias("schedule_relationship"),
        )
        .filter(F.col("trip_id").isNotNull() & F.col("route_id").isNotNull())
    )


def cancelled_trip_share(entities: DataFrame) -> DataFrame:
    """Share of each route's trips reported cancelled, per local day."""
    per_trip = (
        _routed_trips(entities)
        .withColumn("date", local_date(F.col("snapshot_ts")))
        .groupBy("route_id", "date", "trip_id")
        .agg(F.max((F.col("schedule_relationship") == "CANCELED").cast("int")).alias("cancelled"))
    )
    return (
        per_trip.groupBy("route_id", "date")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum(F.coalesce("cancelled", F.lit(0))).cast("bigint").alias("cancelled"),
        )
        .withColumn("share", F.col("cancelled") / F.col("trips"))
    )


def prediction_drift(entities: DataFrame) -> DataFrame:
    """Mean absolute difference between earlier arrival predictions and the final one, by lead band.

    A prediction is the arrival time of the first array position naming a stop in a trip, per
    snapshot; the final prediction of a trip and stop is the one of its latest snapshot.
    """
    updates = (
        exploded_updates(entities, ["stop_id", "arrival_time"], F.col("trip_update.trip.trip_id").alias("trip_id"))
        .select(
            "snapshot_ts", "trip_id", int32_from_text(F.col("route_text")).alias("route_id"), "pos",
            F.col("u.stop_id").alias("stop_id"), F.col("u.arrival_time").alias("arrival_time"),
        )
        .filter(F.col("trip_id").isNotNull() & F.col("stop_id").isNotNull() & F.col("route_id").isNotNull())
    )
    # The first array position naming the stop is the prediction; without a time it predicts nothing.
    first = (
        updates.groupBy("snapshot_ts", "trip_id", "stop_id")
        .agg(F.min(F.struct("pos", "arrival_time", "route_id")).alias("p"))
        .select("snapshot_ts", "trip_id", "stop_id", "p.arrival_time", "p.route_id")
        .filter(F.col("arrival_time").isNotNull())
    )
    per_pair = Window.partitionBy("trip_id", "stop_id")
    final = F.max(F.struct("snapshot_ts", "arrival_time")).over(per_pair)
    lead = F.col("arrival_time") - F.col("snapshot_ts")
    scored = (
        first.withColumn("final", final)
        .filter(F.col("snapshot_ts") < F.col("final.snapshot_ts"))
        .filter((lead >= 0) & (lead <= 3599))
        .select(
            "route_id",
            F.floor(lead / 600).cast("int").alias("lead_band"),
            F.abs(F.col("arrival_time") - F.col("final.arrival_time")).alias("err"),
        )
    )
    return scored.groupBy("route_id", "lead_band").agg(
        F.avg("err").alias("mean_abs_error"), F.count(F.lit(1)).alias("n")
    )


def distinct_trips_by_date(entities: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate number of distinct trip ids per local day (HyperLogLog++, relative error rsd)."""
    rows = with_trip_update(entities).select(
        local_date(F.col("snapshot_ts")).alias("date"), F.col("trip_update.trip.trip_id").alias("trip_id")
    ).filter(F.col("trip_id").isNotNull())
    return rows.groupBy("date").agg(F.approx_count_distinct("trip_id", rsd).alias("trips"))
