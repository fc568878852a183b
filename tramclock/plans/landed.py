"""Queries over raw landed feed files and static archive changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tramclock.operators import changes
from tramclock.operators.feed_decode import entity_view
from tramclock.operators.spatial import latest_stop_points
from tramclock.operators.zones import kmeans_zones
from tramclock.sources import feed
from tramclock.sources.tables import read_table


def feed_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed snapshot files decoded into one row per entity."""
    once = read_table(spark, tables_dir, "feed_files").dropDuplicates(["file_name"])
    decoded = feed.decode_files(once)
    return entity_view(feed.entities_of(decoded))


def feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that are empty or not a complete feed message."""
    return feed.rejects_of(feed.decode_files(read_table(spark, tables_dir, "feed_files")))


def static_stop_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops added, removed, moved or renamed between consecutive timetable archives."""
    return changes.static_stop_changes(read_table(spark, tables_dir, "static_stops"))


def geocode_reply_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates whose stored replies disagree on the area label."""
    return changes.geocode_reply_conflicts(read_table(spark, tables_dir, "geocode_responses"))


def route_name_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes whose public name changed between consecutive timetable archives."""
    return changes.route_name_changes(read_table(spark, tables_dir, "static_routes"))


def stop_load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops of the latest archive left out of the geocoded stop file, with the reason."""
    return changes.stop_load_rejects(
        read_table(spark, tables_dir, "static_stops"), read_table(spark, tables_dir, "geocode_responses")
    )


def stop_zone_clustering(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Stops of the latest archive grouped into k compact zones."""
    points = latest_stop_points(read_table(spark, tables_dir, "static_stops"))
    return kmeans_zones(points, k).withColumnRenamed("id", "stop_id")


# ---------------------------------------------------------------------------------------------
# Expected results as DuckDB SQL over the same tables.

STATIC_STOP_CHANGES_SQL = """
WITH f AS (SELECT * FROM (SELECT archive, stop_id, stop_name, stop_lat, stop_lon,
                                 row_number() OVER (PARTITION BY archive, stop_id ORDER BY line_no) AS rn
                          FROM static_stops) WHERE rn = 1),
a AS (SELECT archive, row_number() OVER (ORDER BY archive) AS idx FROM (SELECT DISTINCT archive FROM static_stops)),
c AS (SELECT f.*, a.idx FROM f JOIN a USING (archive)),
pairs AS (
  SELECT coalesce(cur.archive, nxt.archive) AS archive, coalesce(cur.stop_id, prev.stop_id) AS stop_id,
         cur.stop_id IS NOT NULL AS in_cur, prev.stop_id IS NOT NULL AS in_prev,
         cur.stop_name AS name, prev.stop_name AS p_name, cur.stop_lat AS lat, prev.stop_lat AS p_lat,
         cur.stop_lon AS lon, prev.stop_lon AS p_lon
  FROM (SELECT * FROM c WHERE idx > 1) cur
  FULL OUTER JOIN (SELECT c.*, c.idx + 1 AS at FROM c) prev ON cur.stop_id = prev.stop_id AND cur.idx = prev.at
  LEFT JOIN a nxt ON nxt.idx = prev.at
  WHERE cur.stop_id IS NOT NULL OR nxt.archive IS NOT NULL
)
SELECT archive, stop_id, 'added' AS change FROM pairs WHERE in_cur AND NOT in_prev
UNION ALL SELECT archive, stop_id, 'removed' FROM pairs WHERE in_prev AND NOT in_cur
UNION ALL SELECT archive, stop_id, 'moved' FROM pairs
  WHERE in_cur AND in_prev AND (lat IS DISTINCT FROM p_lat OR lon IS DISTINCT FROM p_lon)
UNION ALL SELECT archive, stop_id, 'renamed' FROM pairs WHERE in_cur AND in_prev AND name IS DISTINCT FROM p_name
"""

GEOCODE_REPLY_CONFLICTS_SQL = """
WITH j AS (SELECT lat, lon, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc FROM geocode_responses),
l AS (SELECT lat, lon,
             CASE WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.address') = 'OBJECT'
                       AND json_array_length(json_keys(doc, '$.address')) > 0
                  THEN coalesce(nullif(json_extract_string(doc, '$.address.suburb'), ''),
                                nullif(json_extract_string(doc, '$.address.neighbourhood'), ''), 'Non trovato')
             END AS label FROM j)
SELECT lat, lon, count(*) AS replies, count(DISTINCT label) AS labels FROM l
GROUP BY lat, lon HAVING count(*) >= 2 AND count(DISTINCT label) >= 2
"""

ROUTE_NAME_CHANGES_SQL = """
WITH f AS (SELECT * FROM (SELECT archive, route_id, replace(route_short_name, '"', '') AS route_name,
                                 row_number() OVER (PARTITION BY archive, route_id ORDER BY line_no) AS rn
                          FROM static_routes) WHERE rn = 1),
a AS (SELECT archive, row_number() OVER (ORDER BY archive) AS idx FROM (SELECT DISTINCT archive FROM static_routes)),
c AS (SELECT f.*, a.idx FROM f JOIN a USING (archive))
SELECT cur.archive, cur.route_id, prev.route_name AS old_name, cur.route_name AS new_name
FROM c cur JOIN c prev ON cur.route_id = prev.route_id AND cur.idx = prev.idx + 1
WHERE cur.route_name IS DISTINCT FROM prev.route_name
"""

STOP_LOAD_REJECTS_SQL = """
WITH latest AS (SELECT * FROM static_stops WHERE archive = (SELECT max(archive) FROM static_stops)),
r AS (SELECT lat, lon, body, fetched_ts FROM (
        SELECT *, row_number() OVER (PARTITION BY lat, lon ORDER BY fetched_ts DESC, body DESC NULLS LAST) AS rn
        FROM geocode_responses) WHERE rn = 1),
j AS (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc FROM r),
u AS (SELECT lat, lon, fetched_ts,
             json_type(doc) = 'OBJECT' AND json_type(doc, '$.address') = 'OBJECT'
             AND json_array_length(json_keys(doc, '$.address')) > 0 AS usable FROM j)
SELECT s.line_no, s.stop_id, s.stop_lat, s.stop_lon,
       CASE WHEN u.fetched_ts IS NULL THEN 'no_reply' ELSE 'no_address' END AS reason
FROM latest s LEFT JOIN u ON s.stop_lat = u.lat AND s.stop_lon = u.lon
WHERE u.fetched_ts IS NULL OR u.usable IS NOT TRUE
"""
