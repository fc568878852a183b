"""Arrival history of the feed archive, the accuracy of shown waits against it, and how the service ran."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tramclock import runtime
from tramclock.operators import arrivals, service
from tramclock.operators.spatial import latest_stop_points
from tramclock.sinks import tables
from tramclock.sources.tables import read_table


def arrival_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each vehicle reached each stop, written as a table and read from there."""
    reached = arrivals.arrivals(read_table(spark, tables_dir, "trip_updates"))
    return spark.read.parquet(tables.write_version(reached, runtime.new_run_dir(spark, "arrival_history")))


def wait_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the shown waits were from the real ones, per route."""
    return arrivals.wait_accuracy(read_table(spark, tables_dir, "trip_updates"), arrival_history(spark, tables_dir))


def running_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running time and speed between neighbouring stops, per route and hour: where vehicles lose time."""
    return service.running_times(arrival_history(spark, tables_dir), latest_stop_points(read_table(spark, tables_dir, "static_stops")))


def transfer_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long passengers wait who change between two lines at a stop: connections worth coordinating."""
    return service.transfer_waits(arrival_history(spark, tables_dir))


def waits_against_timetable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waits of passengers who come at random against those that the timetable promises: lines that run irregularly."""
    return service.waits_against_timetable(arrivals.arrivals(read_table(spark, tables_dir, "trip_updates"), "arrival_delay"))


# ---------------------------------------------------------------------------------------------
# Expected results as DuckDB SQL over the same tables.

ARRIVAL_HISTORY_SQL = """
WITH u AS (
  SELECT snapshot_ts, entity_id, trip_update.trip AS trip,
         CASE WHEN regexp_full_match(trip_update.trip.route_id, '[+-]?[0-9]+')
              THEN TRY_CAST(trip_update.trip.route_id AS INTEGER) END AS route_id,
         unnest(range(len(trip_update.stop_time_update))) AS pos, unnest(trip_update.stop_time_update) AS x
  FROM trip_updates WHERE trip_update IS NOT NULL
),
r AS (
  SELECT trip.trip_id AS trip_id, trip.start_date AS start_date, x.stop_sequence AS stop_sequence,
         coalesce(x.stop_id, '') AS stop_id, route_id, x.arrival."time" AS arrival_ts, snapshot_ts AS reported_ts, pos, entity_id,
         coalesce(trip.schedule_relationship = 'CANCELED', false) OR coalesce(x.schedule_relationship = 'SKIPPED', false) AS absent
  FROM u WHERE trip.trip_id IS NOT NULL AND route_id IS NOT NULL
),
l AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id, start_date, stop_sequence, stop_id ORDER BY reported_ts DESC, pos, entity_id) AS place
  FROM r WHERE absent OR arrival_ts IS NOT NULL
)
SELECT trip_id, start_date, stop_sequence, stop_id, route_id, arrival_ts, reported_ts FROM l WHERE place = 1 AND NOT absent
"""

WAIT_ACCURACY_SQL = f"""
WITH a AS ({ARRIVAL_HISTORY_SQL}),
u AS (
  SELECT snapshot_ts,
         CASE WHEN regexp_full_match(trip_update.trip.route_id, '[+-]?[0-9]+')
              THEN TRY_CAST(trip_update.trip.route_id AS INTEGER) END AS route_id,
         unnest(range(len(trip_update.stop_time_update))) AS pos, unnest(trip_update.stop_time_update) AS x
  FROM trip_updates WHERE trip_update IS NOT NULL
),
s AS (
  SELECT snapshot_ts, x.stop_id AS stop_id, route_id, min(x.arrival."time" - snapshot_ts) AS wait
  FROM u WHERE pos >= 1 AND route_id IS NOT NULL AND x.stop_id != ''
    AND x.arrival."time" - snapshot_ts > 0 AND x.arrival."time" - snapshot_ts < 18000
  GROUP BY ALL
),
m AS (
  SELECT s.snapshot_ts, s.stop_id, s.route_id, s.wait, min(a.arrival_ts) - s.snapshot_ts AS actual
  FROM s LEFT JOIN a ON a.stop_id = s.stop_id AND a.route_id = s.route_id
    AND a.arrival_ts > s.snapshot_ts AND a.arrival_ts < s.snapshot_ts + 18000
  GROUP BY s.snapshot_ts, s.stop_id, s.route_id, s.wait
)
SELECT route_id, count(m.actual) AS n, count(*) - count(m.actual) AS no_show, avg(wait) FILTER (m.actual IS NOT NULL) AS shown,
       avg(m.actual) AS actual, avg(abs(m.actual - wait)) AS error
FROM m GROUP BY route_id
"""

RUNNING_TIMES_SQL = f"""
WITH a AS (SELECT * FROM ({ARRIVAL_HISTORY_SQL}) WHERE stop_id != ''),
p AS (
  SELECT stop_id, TRY_CAST(stop_lat AS DOUBLE) AS lat, TRY_CAST(stop_lon AS DOUBLE) AS lon FROM static_stops
  WHERE archive = (SELECT max(archive) FROM static_stops)
  QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY line_no) = 1
),
l AS (
  SELECT a.route_id, a.stop_id AS from_stop, b.stop_id AS to_stop, CAST((a.arrival_ts + 7200) % 86400 // 3600 AS INTEGER) AS hour,
         count(*) AS n, avg(b.arrival_ts - a.arrival_ts) AS seconds
  FROM a JOIN a b ON a.trip_id = b.trip_id AND a.start_date IS NOT DISTINCT FROM b.start_date AND a.route_id = b.route_id
    AND b.stop_sequence = a.stop_sequence + 1
  WHERE b.arrival_ts - a.arrival_ts > 0 AND b.arrival_ts - a.arrival_ts < 18000
  GROUP BY ALL
)
SELECT l.*, 3600 / seconds * 6371 * 2 * asin(sqrt(
         sin(radians(q.lat - p.lat) / 2) ** 2 + cos(radians(p.lat)) * cos(radians(q.lat)) * sin(radians(q.lon - p.lon) / 2) ** 2
       )) AS kmh
FROM l LEFT JOIN p ON p.stop_id = l.from_stop LEFT JOIN p q ON q.stop_id = l.to_stop
"""

TRANSFER_WAITS_SQL = f"""
WITH a AS (SELECT row_number() OVER () AS visit, * FROM ({ARRIVAL_HISTORY_SQL}) WHERE stop_id != ''),
r AS (SELECT DISTINCT stop_id, route_id FROM a),
c AS (SELECT a.stop_id, a.route_id AS from_route, r.route_id AS to_route, a.arrival_ts FROM a JOIN r ON r.stop_id = a.stop_id AND r.route_id != a.route_id),
t AS (SELECT DISTINCT stop_id, route_id, arrival_ts FROM a),
w AS (
  SELECT c.*, t.arrival_ts - c.arrival_ts AS wait
  FROM c ASOF LEFT JOIN t ON t.stop_id = c.stop_id AND t.route_id = c.to_route AND t.arrival_ts > c.arrival_ts
)
SELECT stop_id, from_route, to_route, count(*) FILTER (wait < 18000) AS n, count(*) - count(*) FILTER (wait < 18000) AS missed,
       avg(wait) FILTER (wait < 18000) AS wait
FROM w GROUP BY ALL
"""

WAITS_AGAINST_TIMETABLE_SQL = f"""
WITH h AS ({ARRIVAL_HISTORY_SQL.replace("reported_ts FROM l", "reported_ts, delay FROM l").replace("AS arrival_ts,", "AS arrival_ts, x.arrival.delay AS delay,")}),
a AS (SELECT * FROM h WHERE stop_id != '' AND delay IS NOT NULL),
g AS (
  SELECT route_id, lead(arrival_ts) OVER (PARTITION BY stop_id, route_id ORDER BY arrival_ts) - arrival_ts AS ran,
         lead(arrival_ts - delay) OVER (PARTITION BY stop_id, route_id ORDER BY arrival_ts - delay) - (arrival_ts - delay) AS planned
  FROM a
)
SELECT route_id, count(*) AS n,
       sum(ran * ran) FILTER (ran > 0 AND ran < 18000) / (2 * sum(ran) FILTER (ran > 0 AND ran < 18000)) AS actual,
       sum(planned * planned) FILTER (planned > 0 AND planned < 18000) / (2 * sum(planned) FILTER (planned > 0 AND planned < 18000)) AS scheduled
FROM g GROUP BY route_id
"""
