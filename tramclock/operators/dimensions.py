"""Stop and route dimensions from static timetable archives and stored reverse-geocoder replies.

Archives are compared by name (``gtfs_YYYYMMDD.zip`` sorts by date). A stop listed twice in an archive
keeps its lowest line. A stop takes the stored reply whose coordinate text equals its own exactly,
the latest one when a coordinate was asked more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tramclock.functions import decimal_from_text, int32_from_text, strip_double_quotes
from tramclock.functions.text import DECIMAL_TEXT

# Area label of a stop whose reply names neither a suburb nor a neighbourhood.
NOT_FOUND = "Non trovato"


def clean_static_stops(static_stops: DataFrame) -> DataFrame:
    """Stop rows ready for loading: names without double quotes, coordinates as numbers."""
    return static_stops.select(
        "archive",
        "line_no",
        "stop_id",
        "stop_code",
        strip_double_quotes(F.col("stop_name")).alias("stop_name"),
        decimal_from_text(F.col("stop_lat")).alias("stop_lat"),
        decimal_from_text(F.col("stop_lon")).alias("stop_lon"),
    )


def clean_static_routes(static_routes: DataFrame) -> DataFrame:
    """Route rows with the public name and the numeric id (null when not a 32-bit integer)."""
    return static_routes.select(
        "archive",
        "line_no",
        "route_id",
        int32_from_text(F.col("route_id")).alias("route_id_int"),
        strip_double_quotes(F.col("route_short_name")).alias("route_name"),
    )


def latest_archive(rows: DataFrame) -> DataFrame:
    """Rows of the archive with the greatest name."""
    return rows.filter(F.col("archive") == rows.select(F.max("archive")).scalar())


def first_line_per(rows: DataFrame, key: str, partition: tuple[str, ...] = ()) -> DataFrame:
    """One row per key (within each partition value): the row with the lowest line_no."""
    others = [c for c in rows.columns if c not in (key, "line_no", *partition)]
    picked = rows.groupBy(*partition, key).agg(F.min(F.struct("line_no", *others)).alias("r"))
    flat = picked.select(*partition, key, "r.line_no", *[F.col(f"r.{c}").alias(c) for c in others])
    return flat.select(*rows.columns)


def area_labels(responses: DataFrame) -> DataFrame:
    """Suburb, neighbourhood and chosen area label of each reply that holds a non-empty address object.

    The label is the suburb when non-empty, else the neighbourhood when non-empty, else Non trovato.
    Names are kept as given (no trimming or re-casing); escaped and raw Unicode read the same.
    """
    address = F.from_json("body", "address map<string,string>")["address"]
    parsed = responses.select("lat", "lon", "fetched_ts", address.alias("address"))
    usable = parsed.filter(F.col("address").isNotNull() & (F.size("address") > 0))
    suburb = F.col("address")["suburb"]
    neighbourhood = F.col("address")["neighbourhood"]
    return usable.select(
        "lat", "lon", "fetched_ts",
        suburb.alias("suburb"),
        neighbourhood.alias("neighbourhood"),
        area_label(suburb, neighbourhood).alias("label"),
    )


def area_label(suburb: Column, neighbourhood: Column) -> Column:
    """Suburb when non-empty, else neighbourhood when non-empty, else Non trovato."""
    return F.coalesce(F.nullif(suburb, F.lit("")), F.nullif(neighbourhood, F.lit("")), F.lit(NOT_FOUND))


def reply_label(body: Column) -> Column:
    """Area label of one reply body; null when the reply has no usable address."""
    address = F.from_json(body, "address map<string,string>")["address"]
    return F.when(
        address.isNotNull() & (F.size(address) > 0), area_label(address["suburb"], address["neighbourhood"])
    )


def latest_reply_per_coordinate(responses: DataFrame) -> DataFrame:
    """One reply per (lat, lon) text: the greatest fetched_ts, then the greatest body."""
    return responses.groupBy("lat", "lon").agg(F.max(F.struct("fetched_ts", "body")).alias("r")).select(
        "lat", "lon", F.col("r.body").alias("body"), F.col("r.fetched_ts").alias("fetched_ts")
    )


def with_reply(stops: DataFrame, responses: DataFrame) -> DataFrame:
    """Stop rows (with stop_lat and stop_lon as text) and their stored reply; null when none matches."""
    replies = latest_reply_per_coordinate(responses).withColumnRenamed("lat", "stop_lat").withColumnRenamed(
        "lon", "stop_lon"
    )
    return stops.join(replies, ["stop_lat", "stop_lon"], "left")


def stop_geocode_join(static_stops: DataFrame, responses: DataFrame) -> DataFrame:
    """Each stop row of the latest archive with its stored reply."""
    stops = latest_archive(static_stops).select("line_no", "stop_id", "stop_lat", "stop_lon")
    return with_reply(stops, responses).select("line_no", "stop_id", "stop_lat", "stop_lon", "body", "fetched_ts")


def geocoded_stops(stops: DataFrame, responses: DataFrame) -> DataFrame:
    """The seven-column geocoded stop rows: stops with a usable reply and their area label.

    Stops without a reply or without a usable address are dropped, leaving gaps in line_no; stops
    whose reply names no area keep the Non trovato label.
    """
    joined = with_reply(stops, responses).withColumn("neighborhood", reply_label(F.col("body")))
    return joined.filter(F.col("neighborhood").isNotNull()).select(
        "line_no",
        "stop_id",
        "stop_code",
        strip_double_quotes(F.col("stop_name")).alias("stop_name"),
        F.col("stop_lat").alias("lat"),
        F.col("stop_lon").alias("lon"),
        "neighborhood",
    )


def geocoded_stops_export(
    static_stops: DataFrame, responses: DataFrame, first: int | None = None, last: int | None = None
) -> DataFrame:
    """Geocoded rows of the latest archive, optionally for lines first <= line_no < last."""
    stops = latest_archive(static_stops)
    if first is not None:
        stops = stops.filter(F.col("line_no") >= first)
    if last is not None:
        stops = stops.filter(F.col("line_no") < last)
    return geocoded_stops(stops, responses)


def load_counts() -> list[Column]:
    """Lines read by the stop loader (Non trovato included) and lines it loads, as aggregates of geocoded rows."""
    loaded = F.when(F.col("neighborhood") != NOT_FOUND, 1)
    return [F.count(F.lit(1)).alias("rows_read"), F.count(loaded).alias("rows_loaded")]


def stop_load_count(geocoded: DataFrame) -> DataFrame:
    """One row with the counts of ``load_counts``."""
    return geocoded.agg(*load_counts())


def _float_from_text(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(FloatType()))


def locations_from_stops(static_stops: DataFrame, responses: DataFrame) -> DataFrame:
    """The stop-to-area dimension: one row per stop of the latest archive with a known area."""
    stops = first_line_per(latest_archive(static_stops), "stop_id")
    geocoded = geocoded_stops(stops, responses).filter(F.col("neighborhood") != NOT_FOUND)
    return geocoded.select(
        "stop_id",
        "stop_name",
        _float_from_text(F.col("lat")).alias("lat"),
        _float_from_text(F.col("lon")).alias("lon"),
        F.col("neighborhood").alias("location"),
    )


def geocoder_label_per_stop(static_stops: DataFrame, responses: DataFrame) -> DataFrame:
    """The geocoder's area label per stop of the latest archive, Non trovato kept (stops without a
    usable reply are absent)."""
    stops = first_line_per(latest_archive(static_stops), "stop_id")
    return geocoded_stops(stops, responses).select("stop_id", F.col("neighborhood").alias("geo_label"))


def new_route_rows(static_routes: DataFrame) -> DataFrame:
    """Routes of the latest archive with integer ids, one per id (lowest line)."""
    rows = clean_static_routes(latest_archive(static_routes)).filter(F.col("route_id_int").isNotNull())
    return first_line_per(rows.select("route_id_int", "line_no", "route_name"), "route_id_int").select(
        F.col("route_id_int").alias("route_id"), "route_name"
    )


def route_rejects(static_routes: DataFrame) -> DataFrame:
    """Routes of the latest archive whose id is not a 32-bit integer."""
    return clean_static_routes(latest_archive(static_routes)).filter(F.col("route_id_int").isNull()).select(
        "archive", "line_no", "route_id"
    )


def upsert(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``new``, plus every row of ``old`` whose key ``new`` does not have (kept as they are)."""
    return old.join(new.select(*keys).distinct(), keys, "left_anti").unionByName(new)


def neighbourhood_rows(static_stops: DataFrame, responses: DataFrame, archive: str) -> DataFrame:
    """The loadable geocoded stops of one archive: first line per stop, Non trovato dropped."""
    stops = first_line_per(static_stops.filter(F.col("archive") == archive), "stop_id")
    return geocoded_stops(stops, responses).filter(F.col("neighborhood") != NOT_FOUND).drop("line_no")
