"""Queries over the landed wait-fact history (``stops_feed``) and the two hand-made dimensions.

Each function takes a session and a table folder and returns a DataFrame; the ``*_SQL`` constants
state the same result in DuckDB SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tramclock import runtime, schemas
from tramclock.operators import fact_quality, forecast, profiles, reports
from tramclock.sinks import tables
from tramclock.sources.tables import read_table


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stops_feed")


def _locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "locations")


def _routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "routes")


def fact_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed facts with capture times recovered from their file names."""
    return fact_quality.scanned_facts(_facts(spark, tables_dir))


def registered_partitions(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Register the date and hour folders of landed facts under ``folder`` for SQL readers; list them with their files and rows.

    Writers leave a folder complete or not at all, so what is registered is committed. Repeated, it adds new folders only.
    """
    tables.register_folders(spark, table, folder, schemas.LANDED_FACTS, ("date", "hour"))
    return fact_quality.partition_inventory(spark.table(table))


def late_fact_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact files stored after their hour closed, with the delay."""
    return fact_quality.late_fact_files(read_table(spark, tables_dir, "fact_files"))


def stop_route_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total wait and row count per stop and route."""
    return reports.stop_route_totals(_facts(spark, tables_dir))


def avg_wait_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average wait per public line name."""
    return reports.avg_wait_by_line(_facts(spark, tables_dir), _routes(spark, tables_dir))


def avg_wait_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count-weighted average wait per area, truncated."""
    return reports.avg_wait_by_area(reports.stop_route_totals(_facts(spark, tables_dir)), _locations(spark, tables_dir))


def avg_wait_by_area_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count-weighted average wait per area and line, truncated."""
    totals = reports.stop_route_totals(_facts(spark, tables_dir))
    return reports.avg_wait_by_area_line(totals, _locations(spark, tables_dir), _routes(spark, tables_dir))


def longest_wait(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest recorded wait."""
    return reports.longest_wait(_facts(spark, tables_dir))


def avg_wait_last_week(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Average wait per line over the seven days ending on as_of (default: the latest date)."""
    return reports.avg_wait_last_week(_facts(spark, tables_dir), _routes(spark, tables_dir), as_of)


def avg_wait_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average wait per local hour of day."""
    return reports.avg_wait_by_hour(_facts(spark, tables_dir))


def report_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area-by-route, per-area and overall truncated averages in one result."""
    return reports.report_rollup(reports.stop_route_totals(_facts(spark, tables_dir)), _locations(spark, tables_dir))


def avg_wait_by_route_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean accepted wait and count per route and local hour: each line's time-of-day profile."""
    return profiles.avg_wait_by_route_hour(_facts(spark, tables_dir))


def avg_wait_by_route_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean accepted wait and count per route and folder date: each line's daily trend."""
    return profiles.avg_wait_by_route_date(_facts(spark, tables_dir))


def rolling_week_wait_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day trailing mean wait per route, for every date on which the route has facts."""
    return profiles.rolling_week_wait_by_route(_facts(spark, tables_dir))


def hourly_wait_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each route's hourly mean wait against its previous hour with facts."""
    return profiles.hourly_wait_change(_facts(spark, tables_dir))


def peak_hour_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hour of day with the highest mean wait, per route."""
    return profiles.peak_hour_by_route(_facts(spark, tables_dir))


def worst_stops_top_k(spark: SparkSession, tables_dir: str, k: int = 20, min_rows: int = 100) -> DataFrame:
    """The k stops with the highest mean accepted wait among stops with at least min_rows facts."""
    return profiles.worst_stops_top_k(_facts(spark, tables_dir), k, min_rows)


def longest_waits_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k longest accepted waits with the stop, route and snapshot where they happened."""
    return profiles.longest_waits_top_k(_facts(spark, tables_dir), k)


def stop_rank_within_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank of each route's stops by mean accepted wait."""
    return profiles.stop_rank_within_route(_facts(spark, tables_dir))


def wait_band_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted waits per route in five-minute bands."""
    return profiles.wait_band_histogram(_facts(spark, tables_dir))


def route_service_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route and day: snapshots containing the route and their share of the day's snapshots."""
    return profiles.route_service_presence(_facts(spark, tables_dir))


def service_gaps(spark: SparkSession, tables_dir: str, gap_s: int = 3600) -> DataFrame:
    """Periods longer than gap_s in which a stop and route had no predicted vehicle."""
    return profiles.service_gaps(_facts(spark, tables_dir), gap_s)


def avg_wait_by_area_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean accepted wait and count per area and local hour of day."""
    return profiles.avg_wait_by_area_hour(_facts(spark, tables_dir), _locations(spark, tables_dir))


def wait_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route-hours whose mean wait is more than three standard deviations from the route's usual level at that hour."""
    return profiles.wait_anomalies(_facts(spark, tables_dir))


def approx_wait_quantiles_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of accepted waits per route, in one pass."""
    return profiles.wait_quantiles_by_route(_facts(spark, tables_dir))


def approx_distinct_stops_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct stops served by each route."""
    return profiles.distinct_stops_by_route(_facts(spark, tables_dir))


def misfiled_fact_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact files stored under a date or hour folder other than the local time in their name."""
    return fact_quality.misfiled_fact_files(_facts(spark, tables_dir))


def unknown_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact stops missing from the locations dimension, whose waits pool under a null area."""
    return fact_quality.unknown_keys(_facts(spark, tables_dir), _locations(spark, tables_dir), "stop_id")


def unknown_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact routes missing from the route dimension, reported without a name."""
    return fact_quality.unknown_keys(_facts(spark, tables_dir), _routes(spark, tables_dir), "route_id")


def dimension_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys listed more than once in the locations or routes dimension, which multiply report rows."""
    return fact_quality.dimension_key_conflicts(_locations(spark, tables_dir), _routes(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# Expected results as DuckDB SQL over the same tables.

_ACCEPTED = "waiting_time > 0 AND waiting_time < 18000"
_SNAPSHOT_TS = "CAST(regexp_extract(file_name, '^([0-9]+)\\.[A-Za-z]+$', 1) AS BIGINT) - 7200"

FACT_SCAN_SQL = f"""
SELECT coalesce(stop_id, '') AS stop_id, route_id, waiting_time, date, hour, {_SNAPSHOT_TS} AS snapshot_ts
FROM stops_feed
"""

STOP_ROUTE_TOTALS_SQL = """
SELECT stop_id, route_id, CAST(sum(waiting_time) AS BIGINT) AS total, count(*) AS n FROM stops_feed GROUP BY ALL
"""

AVG_WAIT_BY_LINE_SQL = """
WITH a AS (SELECT route_id, avg(waiting_time) AS waiting_time FROM stops_feed GROUP BY route_id)
SELECT r.route_name, a.waiting_time FROM a LEFT JOIN routes r ON a.route_id = r.route_id
"""

_TOTALS_CTE = """
t AS (SELECT stop_id, route_id, sum(waiting_time) AS total, count(*) AS n FROM stops_feed GROUP BY ALL),
l AS (SELECT t.*, loc.location FROM t LEFT JOIN locations loc ON t.stop_id = loc.stop_id)
"""

AVG_WAIT_BY_AREA_SQL = f"""
WITH {_TOTALS_CTE}
SELECT location, CAST(sum(total) // sum(n) AS BIGINT) AS waiting_time FROM l GROUP BY location
"""

AVG_WAIT_BY_AREA_LINE_SQL = f"""
WITH {_TOTALS_CTE},
a AS (SELECT location, route_id, CAST(sum(total) // sum(n) AS BIGINT) AS waiting_time FROM l GROUP BY ALL)
SELECT a.location, r.route_name, a.waiting_time FROM a LEFT JOIN routes r ON a.route_id = r.route_id
"""

LONGEST_WAIT_SQL = "SELECT max(waiting_time) AS waiting_time FROM stops_feed"

AVG_WAIT_LAST_WEEK_SQL = """
WITH f AS (SELECT * FROM stops_feed
           WHERE date BETWEEN (SELECT max(date) FROM stops_feed) - 6 AND (SELECT max(date) FROM stops_feed)),
a AS (SELECT route_id, avg(waiting_time) AS waiting_time FROM f GROUP BY route_id)
SELECT r.route_name, a.waiting_time FROM a LEFT JOIN routes r ON a.route_id = r.route_id
"""

AVG_WAIT_BY_HOUR_SQL = "SELECT hour, avg(waiting_time) AS waiting_time FROM stops_feed GROUP BY hour"

REPORT_ROLLUP_SQL = f"""
WITH {_TOTALS_CTE}
SELECT 'area_line' AS level, location, route_id, CAST(sum(total) // sum(n) AS BIGINT) AS waiting_time,
       CAST(sum(n) AS BIGINT) AS n FROM l GROUP BY location, route_id
UNION ALL
SELECT 'area', location, NULL, CAST(sum(total) // sum(n) AS BIGINT), CAST(sum(n) AS BIGINT) FROM l GROUP BY location
UNION ALL
SELECT 'all', NULL, NULL, CAST(sum(total) // sum(n) AS BIGINT), CAST(sum(n) AS BIGINT) FROM l
"""

AVG_WAIT_BY_ROUTE_HOUR_SQL = f"""
SELECT route_id, hour, avg(waiting_time) AS waiting_time, count(*) AS n FROM stops_feed
WHERE {_ACCEPTED} GROUP BY ALL
"""

AVG_WAIT_BY_ROUTE_DATE_SQL = f"""
SELECT route_id, date, avg(waiting_time) AS waiting_time, count(*) AS n FROM stops_feed
WHERE {_ACCEPTED} GROUP BY ALL
"""

ROLLING_WEEK_WAIT_BY_ROUTE_SQL = f"""
WITH d AS (SELECT route_id, date FROM stops_feed WHERE {_ACCEPTED} AND route_id IS NOT NULL GROUP BY ALL)
SELECT d.route_id, d.date, avg(f.waiting_time) AS waiting_time, count(*) AS n
FROM d JOIN stops_feed f ON f.route_id = d.route_id AND f.date BETWEEN d.date - 6 AND d.date
WHERE f.waiting_time > 0 AND f.waiting_time < 18000
GROUP BY d.route_id, d.date
"""

_HOURLY_MEANS_CTE = f"""
m AS (SELECT route_id, date, hour, avg(waiting_time) AS waiting_time FROM stops_feed
      WHERE {_ACCEPTED} AND route_id IS NOT NULL GROUP BY ALL)
"""

HOURLY_WAIT_CHANGE_SQL = f"""
WITH {_HOURLY_MEANS_CTE}
SELECT route_id, date, hour, waiting_time,
       lag(waiting_time) OVER (PARTITION BY route_id ORDER BY date, hour) AS prev_waiting_time,
       waiting_time - lag(waiting_time) OVER (PARTITION BY route_id ORDER BY date, hour) AS change
FROM m
"""

PEAK_HOUR_BY_ROUTE_SQL = f"""
WITH h AS (SELECT route_id, hour, avg(waiting_time) AS m FROM stops_feed
           WHERE {_ACCEPTED} AND route_id IS NOT NULL GROUP BY ALL)
SELECT route_id, hour, m AS waiting_time FROM (
  SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY m DESC, hour) AS rn FROM h) WHERE rn = 1
"""

WORST_STOPS_TOP_K_SQL = f"""
WITH s AS (SELECT stop_id, avg(waiting_time) AS waiting_time, count(*) AS n FROM stops_feed
           WHERE {_ACCEPTED} AND stop_id IS NOT NULL GROUP BY stop_id HAVING count(*) >= 100)
SELECT CAST(row_number() OVER (ORDER BY waiting_time DESC, stop_id) AS INTEGER) AS rank, stop_id, waiting_time, n
FROM s ORDER BY waiting_time DESC, stop_id LIMIT 20
"""

LONGEST_WAITS_TOP_K_SQL = f"""
WITH d AS (SELECT DISTINCT {_SNAPSHOT_TS} AS snapshot_ts, stop_id, route_id, waiting_time FROM stops_feed
           WHERE {_ACCEPTED})
SELECT CAST(row_number() OVER (ORDER BY waiting_time DESC, snapshot_ts NULLS FIRST, stop_id NULLS FIRST,
                               route_id NULLS FIRST) AS INTEGER) AS rank,
       snapshot_ts, stop_id, route_id, waiting_time
FROM d ORDER BY rank LIMIT 10
"""

STOP_RANK_WITHIN_ROUTE_SQL = f"""
WITH s AS (SELECT route_id, stop_id, avg(waiting_time) AS waiting_time FROM stops_feed
           WHERE {_ACCEPTED} AND stop_id IS NOT NULL AND route_id IS NOT NULL GROUP BY ALL)
SELECT route_id, stop_id, waiting_time,
       CAST(dense_rank() OVER (PARTITION BY route_id ORDER BY waiting_time DESC) AS INTEGER) AS rank
FROM s
"""

WAIT_BAND_HISTOGRAM_SQL = f"""
SELECT route_id, CAST(floor(waiting_time / 300) * 300 AS BIGINT) AS band_start, count(*) AS n
FROM stops_feed WHERE {_ACCEPTED} GROUP BY ALL
"""

ROUTE_SERVICE_PRESENCE_SQL = """
WITH d AS (SELECT date, count(DISTINCT file_name) AS total FROM stops_feed GROUP BY date),
r AS (SELECT route_id, date, count(DISTINCT file_name) AS snapshots FROM stops_feed
      WHERE route_id IS NOT NULL GROUP BY ALL)
SELECT r.route_id, r.date, r.snapshots, r.snapshots / d.total AS share FROM r JOIN d USING (date)
"""

SERVICE_GAPS_SQL = f"""
WITH s AS (SELECT DISTINCT stop_id, route_id, {_SNAPSHOT_TS} AS snapshot_ts FROM stops_feed
           WHERE {_ACCEPTED} AND stop_id IS NOT NULL AND route_id IS NOT NULL),
g AS (SELECT stop_id, route_id, snapshot_ts AS gap_start,
             lead(snapshot_ts) OVER (PARTITION BY stop_id, route_id ORDER BY snapshot_ts) AS gap_end FROM s)
SELECT stop_id, route_id, gap_start, gap_end, gap_end - gap_start AS seconds FROM g WHERE gap_end - gap_start > 3600
"""

AVG_WAIT_BY_AREA_HOUR_SQL = f"""
SELECT l.location, f.hour, avg(f.waiting_time) AS waiting_time, count(*) AS n
FROM stops_feed f LEFT JOIN locations l ON f.stop_id = l.stop_id
WHERE f.waiting_time > 0 AND f.waiting_time < 18000 GROUP BY ALL
"""

WAIT_ANOMALIES_SQL = f"""
WITH {_HOURLY_MEANS_CTE},
s AS (SELECT *, count(*) OVER w AS dates, avg(waiting_time) OVER w AS baseline, stddev_pop(waiting_time) OVER w AS sd
      FROM m WINDOW w AS (PARTITION BY route_id, hour))
SELECT route_id, date, hour, waiting_time, baseline, sd FROM s
WHERE dates >= 7 AND sd > 0 AND abs(waiting_time - baseline) > 3 * sd
"""

MISFILED_FACT_FILES_SQL = """
WITH f AS (SELECT file_name, date, hour, count(*) AS rows,
                  CAST(regexp_extract(file_name, '^([0-9]+)\\.[A-Za-z]+$', 1) AS BIGINT) AS local FROM stops_feed GROUP BY ALL),
e AS (SELECT *, CAST(DATE '1970-01-01' + CAST(floor(local / 86400) AS INTEGER) AS DATE) AS expected_date,
             CAST((local % 86400) // 3600 AS INTEGER) AS expected_hour FROM f)
SELECT file_name, date, hour, expected_date, expected_hour, rows FROM e
WHERE date <> expected_date OR hour <> expected_hour
"""

UNKNOWN_STOPS_SQL = """
SELECT stop_id, count(*) AS rows FROM stops_feed
WHERE stop_id IS NOT NULL AND stop_id NOT IN (SELECT stop_id FROM locations WHERE stop_id IS NOT NULL)
GROUP BY stop_id
"""

UNKNOWN_ROUTES_SQL = """
SELECT route_id, count(*) AS rows FROM stops_feed
WHERE route_id IS NOT NULL AND route_id NOT IN (SELECT route_id FROM routes WHERE route_id IS NOT NULL)
GROUP BY route_id
"""

DIMENSION_KEY_CONFLICTS_SQL = """
SELECT 'locations' AS dimension, stop_id AS key, count(*) AS copies,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM locations l2 WHERE l2.stop_id = l.stop_id)) AS variants
FROM locations l GROUP BY stop_id HAVING count(*) > 1
UNION ALL
SELECT 'routes', CAST(route_id AS VARCHAR), count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM routes r2 WHERE r2.route_id = r.route_id))
FROM routes r GROUP BY route_id HAVING count(*) > 1
"""


LATE_FACT_FILES_SQL = """
WITH f AS (SELECT file_name, stored_ts, CAST(split_part(file_name, '.', 1) AS BIGINT) AS stem FROM fact_files),
c AS (SELECT *, epoch_us(stored_ts) - ((stem // 3600 + 1) * 3600 - 7200) * 1000000 AS late_us FROM f)
SELECT file_name, DATE '1970-01-01' + CAST(stem // 86400 AS INTEGER) AS date, CAST(stem % 86400 // 3600 AS INTEGER) AS hour,
       stored_ts, late_us // 1000000 AS delay
FROM c WHERE late_us > 0
"""


def wait_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast each route's mean wait by hour of day for the final week, from daily totals written once."""
    daily = tables.write_version(forecast.daily_totals(_facts(spark, tables_dir)), runtime.new_run_dir(spark, "wait_forecast"))
    return forecast.wait_forecast(spark.read.parquet(daily))
