"""Queries over the archive of decoded feed entities (the ``trip_updates`` table).

Each function takes a session and a table folder and returns a DataFrame; the ``*_SQL`` constants
state the same result in DuckDB SQL over the same tables, and serve as expected answers in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramclock.functions import fact_file_name, local_date, local_hour
from tramclock.functions.time import ntz_from_epoch, seconds_between_ntz, zoned_wall_clock
from tramclock.operators import feed_quality, waits
from tramclock.sources.tables import read_table


def _entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_updates")


def trip_update_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed entities that carry a trip update, with their trip descriptor."""
    return waits.trip_update_entities(_entities(spark, tables_dir))


def stop_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stop time update, with its array position."""
    return waits.stop_updates(_entities(spark, tables_dir))


def candidate_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted candidate waits per stop update, first update of each trip skipped."""
    return waits.candidate_waits(_entities(spark, tables_dir))


def nearest_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest-vehicle wait per snapshot, stop and route."""
    return waits.nearest_waits(_entities(spark, tables_dir))


def unbounded_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest wait per snapshot, stop and route with no accepted range, as the older ingest did."""
    return waits.nearest_waits(_entities(spark, tables_dir), bounded=False)


def route_id_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip-update entities whose route id is not a 32-bit integer."""
    return waits.route_id_rejects(_entities(spark, tables_dir))


def local_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local date, hour and fact file name of each snapshot, with the fixed two-hour shift."""
    ts = F.col("snapshot_ts")
    return (
        _entities(spark, tables_dir)
        .select("snapshot_ts")
        .distinct()
        .select(
            "snapshot_ts",
            local_date(ts).alias("date"),
            local_hour(ts).alias("hour"),
            fact_file_name(ts).alias("fact_file"),
        )
    )


def local_partitions_zoned(spark: SparkSession, tables_dir: str, zone: str = "Europe/Rome") -> DataFrame:
    """Civil date and hour of each snapshot in a named zone, daylight-saving changes honoured."""
    ts = F.col("snapshot_ts")
    wall = zoned_wall_clock(ts, zone)
    return (
        _entities(spark, tables_dir)
        .select("snapshot_ts")
        .distinct()
        .select(
            "snapshot_ts",
            F.to_date(wall).alias("date"),
            F.hour(wall).alias("hour"),
            seconds_between_ntz(ntz_from_epoch(ts), wall).cast("int").alias("offset_s"),
        )
    )


def snapshot_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed snapshot: entity and update counts, header clock lag, landing delay."""
    return feed_quality.snapshot_health(_entities(spark, tables_dir))


def late_snapshots(spark: SparkSession, tables_dir: str, threshold_s: int = 600) -> DataFrame:
    """Snapshots that landed more than ten minutes after capture."""
    return feed_quality.late_snapshots(_entities(spark, tables_dir), threshold_s)


def duplicate_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots delivered more than once."""
    return feed_quality.duplicate_snapshots(_entities(spark, tables_dir))


def stop_sequence_disorder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip updates whose stop updates are not in ascending stop_sequence order."""
    return feed_quality.stop_sequence_disorder(_entities(spark, tables_dir))


def avg_wait_by_route_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean nearest wait per route and direction."""
    return feed_quality.avg_wait_by_route_direction(_entities(spark, tables_dir))


def headways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean predicted spacing between consecutive vehicles per route."""
    return feed_quality.headways(_entities(spark, tables_dir))


def prediction_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of earlier arrival predictions against the final one, per route and lead band."""
    return feed_quality.prediction_drift(_entities(spark, tables_dir))


def delay_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean reported arrival delay per route."""
    return feed_quality.delay_by_route(_entities(spark, tables_dir))


def cancelled_trip_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of cancelled trips per route and local day."""
    return feed_quality.cancelled_trip_share(_entities(spark, tables_dir))


def approx_distinct_trips_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct trips per local day."""
    return feed_quality.distinct_trips_by_date(_entities(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# Expected results as DuckDB SQL over the same tables.

# Stop time updates of entities with a trip update, with 0-based array position and parsed route.
_UPDATES_CTE = """
u AS (
  SELECT file_name, snapshot_ts, entity_id,
         trip_update.trip.route_id AS route_text,
         trip_update.trip.direction_id AS direction_id,
         CASE WHEN regexp_full_match(trip_update.trip.route_id, '[+-]?[0-9]+')
              THEN TRY_CAST(trip_update.trip.route_id AS INTEGER) END AS route_int,
         unnest(range(len(trip_update.stop_time_update))) AS pos,
         unnest(trip_update.stop_time_update) AS x
  FROM trip_updates WHERE trip_update IS NOT NULL
),
c AS (
  SELECT snapshot_ts, entity_id, CAST(pos AS INTEGER) AS pos, coalesce(x.stop_id, '') AS stop_id,
         route_int AS route_id, direction_id, coalesce(x.arrival."time", 0) - snapshot_ts AS waiting_time
  FROM u WHERE pos >= 1 AND route_int IS NOT NULL
)
"""

TRIP_UPDATE_ENTITIES_SQL = """
SELECT DISTINCT file_name, entity_id, snapshot_ts, trip_update.trip.trip_id AS trip_id,
       trip_update.trip.route_id AS route_id, trip_update.trip.direction_id AS direction_id,
       trip_update.trip.schedule_relationship AS schedule_relationship,
       CAST(coalesce(len(trip_update.stop_time_update), 0) AS INTEGER) AS n_updates
FROM trip_updates WHERE trip_update IS NOT NULL
"""

STOP_UPDATES_SQL = f"""
WITH {_UPDATES_CTE}
SELECT DISTINCT snapshot_ts, entity_id, CAST(pos AS INTEGER) AS pos, route_text AS route_id,
       x.stop_sequence AS stop_sequence, x.stop_id AS stop_id,
       x.arrival."time" AS arrival_time, x.departure."time" AS departure_time
FROM u
"""

CANDIDATE_WAITS_SQL = f"""
WITH {_UPDATES_CTE}
SELECT DISTINCT snapshot_ts, entity_id, pos, stop_id, route_id, waiting_time
FROM c WHERE waiting_time > 0 AND waiting_time < 18000
"""

NEAREST_WAITS_SQL = f"""
WITH {_UPDATES_CTE}
SELECT snapshot_ts, stop_id, route_id, min(waiting_time) AS waiting_time
FROM c WHERE waiting_time > 0 AND waiting_time < 18000
GROUP BY ALL
"""

UNBOUNDED_WAITS_SQL = f"""
WITH {_UPDATES_CTE}
SELECT snapshot_ts, stop_id, route_id, min(waiting_time) AS waiting_time
FROM c GROUP BY ALL
"""

ROUTE_ID_REJECTS_SQL = """
SELECT DISTINCT snapshot_ts, entity_id, trip_update.trip.route_id AS route_id
FROM trip_updates
WHERE trip_update IS NOT NULL
  AND (CASE WHEN regexp_full_match(trip_update.trip.route_id, '[+-]?[0-9]+')
            THEN TRY_CAST(trip_update.trip.route_id AS INTEGER) END) IS NULL
"""

LOCAL_PARTITIONS_SQL = """
SELECT DISTINCT snapshot_ts,
       CAST(DATE '1970-01-01' + CAST(floor((snapshot_ts + 7200) / 86400) AS INTEGER) AS DATE) AS date,
       CAST(((snapshot_ts + 7200) % 86400) // 3600 AS INTEGER) AS hour,
       CAST(snapshot_ts + 7200 AS VARCHAR) || '.csv' AS fact_file
FROM trip_updates
"""

LOCAL_PARTITIONS_ZONED_SQL = """
WITH s AS (SELECT DISTINCT snapshot_ts FROM trip_updates),
w AS (SELECT snapshot_ts, timezone('Europe/Rome', to_timestamp(snapshot_ts)) AS wall FROM s)
SELECT snapshot_ts, CAST(wall AS DATE) AS date, CAST(hour(wall) AS INTEGER) AS hour,
       CAST(epoch(wall) - snapshot_ts AS INTEGER) AS offset_s
FROM w
"""

SNAPSHOT_HEALTH_SQL = """
WITH e AS (
  SELECT DISTINCT ON (file_name, entity_id) file_name, entity_id, snapshot_ts, feed_ts, landed_ts,
         trip_update IS NOT NULL AS has_trip, vehicle_position IS NOT NULL AS has_vehicle,
         coalesce(len(trip_update.stop_time_update), 0) AS n_updates
  FROM trip_updates
)
SELECT file_name, max(snapshot_ts) AS snapshot_ts, count(*) AS entities,
       count(*) FILTER (WHERE has_trip) AS trip_entities,
       count(*) FILTER (WHERE has_vehicle) AS vehicle_entities,
       CAST(sum(n_updates) AS BIGINT) AS updates,
       max(snapshot_ts) - max(feed_ts) AS header_lag,
       CAST(floor(epoch_us(min(landed_ts)) / 1000000) AS BIGINT) - max(snapshot_ts) AS landing_delay
FROM e GROUP BY file_name
"""

LATE_SNAPSHOTS_SQL = """
WITH f AS (SELECT file_name, max(snapshot_ts) AS snapshot_ts, min(landed_ts) AS landed_ts
           FROM trip_updates GROUP BY file_name)
SELECT file_name, snapshot_ts, landed_ts,
       CAST(floor(epoch_us(landed_ts) / 1000000) AS BIGINT) - snapshot_ts AS delay,
       CAST(DATE '1970-01-01' + CAST(floor((snapshot_ts + 7200) / 86400) AS INTEGER) AS DATE) AS date,
       CAST(((snapshot_ts + 7200) % 86400) // 3600 AS INTEGER) AS hour
FROM f WHERE CAST(floor(epoch_us(landed_ts) / 1000000) AS BIGINT) - snapshot_ts > 600
"""

DUPLICATE_SNAPSHOTS_SQL = """
SELECT file_name, max(c) AS copies
FROM (SELECT file_name, entity_id, count(*) AS c FROM trip_updates GROUP BY ALL)
GROUP BY file_name HAVING max(c) > 1
"""

STOP_SEQUENCE_DISORDER_SQL = """
WITH e AS (
  SELECT DISTINCT snapshot_ts, entity_id, trip_update.trip.trip_id AS trip_id,
         CAST(coalesce(len(trip_update.stop_time_update), 0) AS INTEGER) AS n_updates,
         list_filter(list_transform(trip_update.stop_time_update, lambda x: x.stop_sequence), lambda s: s IS NOT NULL) AS seqs
  FROM trip_updates WHERE trip_update IS NOT NULL
)
SELECT snapshot_ts, entity_id, trip_id, n_updates FROM e
WHERE len(seqs) >= 2 AND len(list_filter(range(2, len(seqs) + 1), lambda i: seqs[i] <= seqs[i - 1])) > 0
"""

AVG_WAIT_BY_ROUTE_DIRECTION_SQL = f"""
WITH {_UPDATES_CTE},
m AS (SELECT snapshot_ts, stop_id, route_id, direction_id, min(waiting_time) AS w
      FROM c WHERE waiting_time > 0 AND waiting_time < 18000 GROUP BY ALL)
SELECT route_id, direction_id, avg(w) AS waiting_time, count(*) AS n FROM m GROUP BY ALL
"""

HEADWAYS_SQL = f"""
WITH {_UPDATES_CTE},
d AS (SELECT DISTINCT snapshot_ts, entity_id, pos, stop_id, route_id, waiting_time
      FROM c WHERE waiting_time > 0 AND waiting_time < 18000),
g AS (SELECT snapshot_ts + waiting_time - lag(snapshot_ts + waiting_time)
               OVER (PARTITION BY snapshot_ts, stop_id, route_id ORDER BY waiting_time) AS h, route_id FROM d)
SELECT route_id, avg(h) AS headway, count(*) AS n FROM g WHERE h IS NOT NULL GROUP BY route_id
"""

DELAY_BY_ROUTE_SQL = f"""
WITH {_UPDATES_CTE},
d AS (SELECT DISTINCT snapshot_ts, entity_id, pos, route_int AS route_id, x.arrival.delay AS delay
      FROM u WHERE route_int IS NOT NULL AND x.arrival.delay IS NOT NULL)
SELECT route_id, avg(delay) AS delay, count(*) AS n FROM d GROUP BY route_id
"""

CANCELLED_TRIP_SHARE_SQL = """
WITH t AS (
  SELECT CASE WHEN regexp_full_match(trip_update.trip.route_id, '[+-]?[0-9]+')
              THEN TRY_CAST(trip_update.trip.route_id AS INTEGER) END AS route_id,
         CAST(DATE '1970-01-01' + CAST(floor((snapshot_ts + 7200) / 86400) AS INTEGER) AS DATE) AS date,
         trip_update.trip.trip_id AS trip_id,
         trip_update.trip.schedule_relationship = 'CANCELED' AS cancelled
  FROM trip_updates WHERE trip_update IS NOT NULL AND trip_update.trip.trip_id IS NOT NULL
)
SELECT route_id, date, count(DISTINCT trip_id) AS trips,
       count(DISTINCT trip_id) FILTER (WHERE cancelled) AS cancelled,
       count(DISTINCT trip_id) FILTER (WHERE cancelled) / count(DISTINCT trip_id) AS share
FROM t WHERE route_id IS NOT NULL GROUP BY route_id, date
"""

PREDICTION_DRIFT_SQL = """
WITH u AS (
  SELECT snapshot_ts, trip_update.trip.trip_id AS trip_id,
         CASE WHEN regexp_full_match(trip_update.trip.route_id, '[+-]?[0-9]+')
              THEN TRY_CAST(trip_update.trip.route_id AS INTEGER) END AS route_id,
         unnest(range(len(trip_update.stop_time_update))) AS pos,
         unnest(trip_update.stop_time_update) AS x
  FROM trip_updates WHERE trip_update IS NOT NULL
),
p AS (
  SELECT snapshot_ts, trip_id, x.stop_id AS stop_id, min((pos, x.arrival."time", route_id)) AS m
  FROM u WHERE trip_id IS NOT NULL AND x.stop_id IS NOT NULL AND route_id IS NOT NULL
  GROUP BY ALL
  HAVING min((pos, x.arrival."time", route_id))[2] IS NOT NULL
),
q AS (
  SELECT snapshot_ts, trip_id, stop_id, m[2] AS arrival_time, m[3] AS route_id,
         max((snapshot_ts, m[2])) OVER (PARTITION BY trip_id, stop_id) AS f
  FROM p
)
SELECT route_id, CAST(floor((arrival_time - snapshot_ts) / 600) AS INTEGER) AS lead_band,
       avg(abs(arrival_time - f[2])) AS mean_abs_error, count(*) AS n
FROM q WHERE snapshot_ts < f[1] AND arrival_time - snapshot_ts BETWEEN 0 AND 3599
GROUP BY ALL
"""
