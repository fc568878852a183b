"""When vehicles reached stops, as told by the last report on each visit, and how shown waits compare with that."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tramclock.functions import int32_from_text
from tramclock.operators.waits import MAX_WAIT_EXCLUSIVE, exploded_updates, nearest_waits

VISIT = ["trip_id", "start_date", "stop_sequence", "stop_id"]


def arrivals(entities: DataFrame, *fields: str) -> DataFrame:
    """One row per visit of a trip to a stop that took place, with its arrival time and when that was reported.

    ``fields`` names more stop-update fields to take from that report.

    The last report on a visit decides: the latest snapshot, then the lowest array position. A visit whose last
    report cancels the trip or skips the stop has no row.
    """
    trip = F.col("trip_update.trip")
    rows = exploded_updates(
        entities,
        ["stop_sequence", "stop_id", "arrival_time", "relationship", *fields],
        trip["trip_id"].alias("trip_id"), trip["start_date"].alias("start_date"), trip["schedule_relationship"].alias("trip_relationship"),
    )
    absent = F.col("trip_relationship").eqNullSafe("CANCELED") | F.col("u.relationship").eqNullSafe("SKIPPED")
    reports = rows.select(
        "trip_id", "start_date", F.col("u.stop_sequence").alias("stop_sequence"), F.coalesce("u.stop_id", F.lit("")).alias("stop_id"),
        F.struct(
            (-F.col("snapshot_ts")).alias("age"), "pos", "entity_id", int32_from_text(F.col("route_text")).alias("route_id"),
            F.col("u.arrival_time").alias("arrival_ts"), absent.alias("absent"), *(F.col(f"u.{field}") for field in fields),
        ).alias("report"),
    ).where("trip_id IS NOT NULL AND report.route_id IS NOT NULL AND (report.absent OR report.arrival_ts IS NOT NULL)")
    last = reports.groupBy(*VISIT).agg(F.min("report").alias("report")).where("NOT report.absent")
    return last.select(*VISIT, "report.route_id", "report.arrival_ts", (-F.col("report.age")).alias("reported_ts"), *(f"report.{field}" for field in fields))


def with_next_arrival(asked: DataFrame, reached: DataFrame) -> DataFrame:
    """Add ``next_ts`` to rows of (stop_id, route_id, at): when the route's next vehicle after ``at`` came to the stop.

    Null if none came within the longest wait; a later time may stand there too. Both sides meet in stretches of time as
    long as that wait, each arrival also in the stretch before its own, so that a busy stop's history is spread over many tasks.
    """
    own = F.floor(F.col("arrival_ts") / MAX_WAIT_EXCLUSIVE)
    came = reached.where("stop_id != ''").select("stop_id", "route_id", "arrival_ts", F.explode(F.array(own, own - 1)).alias("stretch"))
    asked = asked.withColumn("stretch", F.floor(F.col("at") / MAX_WAIT_EXCLUSIVE))
    both = asked.unionByName(came.withColumn("at", F.col("arrival_ts")), allowMissingColumns=True)
    # Latest first, questions before arrivals of the same second: what precedes a question is all that came after it.
    later = Window.partitionBy("stop_id", "route_id", "stretch").orderBy(F.desc("at"), F.col("arrival_ts").isNotNull())
    met = both.withColumn("next_ts", F.min("arrival_ts").over(later.rowsBetween(Window.unboundedPreceding, 0)))
    return met.where("arrival_ts IS NULL").drop("arrival_ts", "stretch")


def wait_accuracy(entities: DataFrame, reached: DataFrame) -> DataFrame:
    """Per route: shown waits against the time until the next vehicle of ``reached`` came to the stop."""
    shown = nearest_waits(entities).where("stop_id != ''").withColumn("at", F.col("snapshot_ts"))
    met = with_next_arrival(shown, reached)
    wait = F.col("next_ts") - F.col("snapshot_ts")
    waited = met.select("route_id", "waiting_time", F.when(wait < MAX_WAIT_EXCLUSIVE, wait).alias("actual"))
    return waited.groupBy("route_id").agg(
        F.count("actual").alias("n"),
        F.count_if(F.col("actual").isNull()).alias("no_show"),
        F.avg(F.when(F.col("actual").isNotNull(), F.col("waiting_time"))).alias("shown"),
        F.avg("actual").alias("actual"),
        F.avg(F.abs(F.col("actual") - F.col("waiting_time"))).alias("error"),
    )
