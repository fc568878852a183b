"""Changes between consecutive timetable archives and conflicting geocoder replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tramclock.functions import strip_double_quotes
from tramclock.operators.dimensions import first_line_per, latest_archive, reply_label, with_reply


def archive_order(rows: DataFrame) -> DataFrame:
    """Archive names numbered in name order (one small row per archive)."""
    names = rows.select("archive").distinct()
    return names.select("archive", F.row_number().over(Window.orderBy("archive")).alias("idx"))


def static_stop_changes(static_stops: DataFrame) -> DataFrame:
    """Per archive after the first: stops added, removed, moved or renamed since the archive before."""
    firsts = first_line_per(
        static_stops.select("archive", "line_no", "stop_id", "stop_name", "stop_lat", "stop_lon"),
        "stop_id",
        ("archive",),
    )
    order = archive_order(static_stops)
    current = firsts.join(order, "archive").select(
        "stop_id", F.col("idx").alias("at"), "archive", "stop_name", "stop_lat", "stop_lon"
    )
    later = order.select(F.col("idx").alias("at"), F.col("archive").alias("later_archive"))
    before = firsts.join(order, "archive").select(
        "stop_id", (F.col("idx") + 1).alias("at"),
        F.col("stop_name").alias("p_name"), F.col("stop_lat").alias("p_lat"), F.col("stop_lon").alias("p_lon"),
    ).join(later, "at")
    pairs = current.filter(F.col("at") > 1).join(before, ["stop_id", "at"], "full_outer")
    archive = F.coalesce(F.col("archive"), F.col("later_archive"))
    both = F.col("archive").isNotNull() & F.col("later_archive").isNotNull()
    moved_lat = ~F.col("stop_lat").eqNullSafe(F.col("p_lat"))
    moved_lon = ~F.col("stop_lon").eqNullSafe(F.col("p_lon"))
    changes = F.array_compact(
        F.array(
            F.when(F.col("later_archive").isNull(), F.lit("added")),
            F.when(F.col("archive").isNull(), F.lit("removed")),
            F.when(both & (moved_lat | moved_lon), F.lit("moved")),
            F.when(both & ~F.col("stop_name").eqNullSafe(F.col("p_name")), F.lit("renamed")),
        )
    )
    return pairs.select(archive.alias("archive"), "stop_id", F.explode(changes).alias("change"))


def geocode_reply_conflicts(responses: DataFrame) -> DataFrame:
    """Coordinates asked more than once whose replies give at least two different area labels."""
    labelled = responses.select("lat", "lon", reply_label(F.col("body")).alias("label"))
    return (
        labelled.groupBy("lat", "lon")
        .agg(F.count(F.lit(1)).alias("replies"), F.count_distinct("label").alias("labels"))
        .filter((F.col("replies") >= 2) & (F.col("labels") >= 2))
    )


def route_name_changes(static_routes: DataFrame) -> DataFrame:
    """Routes whose public name differs from the archive before (first line per route id and archive)."""
    names = first_line_per(
        static_routes.select(
            "archive", "line_no", "route_id", strip_double_quotes(F.col("route_short_name")).alias("route_name")
        ),
        "route_id",
        ("archive",),
    )
    order = archive_order(static_routes)
    current = names.join(order, "archive").select("route_id", "archive", "idx", "route_name")
    before = names.join(order, "archive").select(
        "route_id", (F.col("idx") + 1).alias("idx"), F.col("route_name").alias("old_name")
    )
    return (
        current.join(before, ["route_id", "idx"], "inner")
        .filter(~F.col("route_name").eqNullSafe(F.col("old_name")))
        .select("archive", "route_id", "old_name", F.col("route_name").alias("new_name"))
    )


def stop_load_rejects(static_stops: DataFrame, responses: DataFrame) -> DataFrame:
    """Stops of the latest archive that the geocoded stop file leaves out, with the reason: no stored
    reply for the coordinate text, or a reply without a usable address. These are the stops to send
    to the geocoder again."""
    stops = latest_archive(static_stops).select("line_no", "stop_id", "stop_lat", "stop_lon")
    joined = with_reply(stops, responses)
    reason = F.when(F.col("fetched_ts").isNull(), F.lit("no_reply")).when(
        reply_label(F.col("body")).isNull(), F.lit("no_address")
    )
    return joined.select("line_no", "stop_id", "stop_lat", "stop_lon", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )
