"""Publication of staged report files and the CSV export of reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tramclock import runtime, schemas
from tramclock.operators import publication
from tramclock.operators import reports as report_ops
from tramclock.plans.ingest import refresh_reports
from tramclock.sinks import csv_export, manifest, publish, tables
from tramclock.sources.tables import read_table
from tramclock.streaming import ingest as stream


def report_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged result-file event with the public name it maps to."""
    return publication.report_routing(read_table(spark, tables_dir, "result_files"))


def result_publication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged file chosen for each public name: the latest mapped event."""
    return publication.latest_per_name(read_table(spark, tables_dir, "result_files"))


def publish_staged(spark: SparkSession, chosen: DataFrame, staged_root: str, published_root: str) -> list[str]:
    """Copy each chosen staged file (``<staged_root>/<bucket>/<key>``) to its public name.

    The choice has at most one row per public name, a bounded handful. Staged files are left in place:
    they belong to the run that staged them, and replaying an event copies the same file again.
    """
    done = []
    for row in chosen.select("published_name", "bucket", "key").collect():
        target = f"{published_root.rstrip('/')}/{row['published_name']}"
        csv_export.copy_file(spark, f"{staged_root.rstrip('/')}/{row['bucket']}/{row['key']}", target)
        done.append(target)
    return done


def publish_run(spark: SparkSession, reports: DataFrame, staged_root: str, published_root: str, bucket: str = "reports") -> list[str]:
    """Stage the reports of a written result, publish them, then remove the staged copies.

    Only files that this call staged are removed, and only when all of them are public. Files of other runs, and those
    whose folder has no public name, stay where they are.
    """
    staged = publish.StagedReports(spark, staged_root, bucket)
    for report in publish.REPORT_COLUMNS:
        staged.stage(reports, report)
    done = publish_staged(spark, publication.latest_per_name(staged.events()), staged_root, published_root)
    staged.remove()
    return done


def publish_stream(spark: SparkSession, events: DataFrame, run: str, staged_root: str | None = None, published_root: str | None = None) -> str:
    """Publish staged report files as their events (bucket, key, event_ts) arrive; returns the table with the log.

    Each event that names a report enters the log once, however often and in whatever order events are delivered. A file is
    copied to its public name if its event is the latest of that name so far, so a late one never replaces a newer report.
    Without ``staged_root`` only the log is kept.
    """
    log = runtime.run_table(run, "publications")
    key = ["bucket", "key", "event_ts"]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        named = publication.report_routing(batch).where("published_name IS NOT NULL").drop("fires")
        if staged_root:
            last = manifest.changes(spark, f"{run}/public", manifest.last_change(spark, f"{run}/public") - 1)
            public = last[-1]["public"] if last else {}
            newer = {}
            for row in publication.latest_per_name(named).collect():
                place = [row.event_ts.timestamp(), row.bucket, row.key]
                if place > public.get(row.published_name, []):
                    newer[row.published_name] = place
            chosen = [(name, bucket, key) for name, (_, bucket, key) in newer.items()]
            publish_staged(spark, spark.createDataFrame(chosen, "published_name string, bucket string, key string"), staged_root, published_root)
            if newer:
                manifest.record(spark, f"{run}/public", {}, public=public | newer)
        stream.append_unseen(named.withColumn("date", F.to_date("event_ts")), key, ["date"], log, f"{run}/publications")

    stream.run_available(events, f"{run}/checkpoint", on_batch)
    tables.create_partitioned(spark, log, schemas.PUBLICATIONS, ["date"], f"{run}/publications")
    return log


def stream_publication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log of published report files: which file each public name held, and until when."""
    run = runtime.new_run_dir(spark, "stream_publication")
    events = spark.readStream.schema(schemas.RESULT_FILES).option("maxFilesPerTrigger", 200).parquet(f"{tables_dir}/result_files.parquet*")
    log = spark.table(publish_stream(spark, events, run))
    following = Window.partitionBy("published_name").orderBy("event_ts", "bucket", "key")
    return log.select("published_name", "bucket", "key", "event_ts", F.lead("event_ts").over(following).alias("replaced_ts"))


def report_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the four reports as staged CSV files and read them back, one row per report row."""
    out = runtime.new_run_dir(spark, "report_csv_export")
    refresh_reports(
        spark,
        read_table(spark, tables_dir, "stops_feed"),
        read_table(spark, tables_dir, "locations"),
        read_table(spark, tables_dir, "routes"),
        out,
    )
    parts = []
    for report in (report_ops.BY_LINE, report_ops.BY_AREA, report_ops.BY_AREA_LINE, report_ops.LONGEST):
        staged = csv_export.read_report_csv(spark, f"{out}/staged/{report}.csv")
        parts.append(
            staged.select(
                F.lit(report).alias("report"),
                *[
                    (F.col(c) if c in staged.columns else F.lit(None)).cast(schemas.REPORTS[c].dataType).alias(c)
                    for c in ("location", "route_name", "waiting_time")
                ],
            )
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# ---------------------------------------------------------------------------------------------
# Expected results as DuckDB SQL over the same tables.

_ROUTING_CASE = """
CASE WHEN starts_with(key, 'results/') AND ends_with(key, '.csv') THEN
  CASE WHEN contains(key, 'average_waiting_minutes_last_week') THEN 'average_waiting_minutes_last_week'
       WHEN contains(key, 'average_waiting_minutes') THEN 'average_waiting_time_minutes.csv'
       WHEN contains(key, 'average_waiting_over_the_day') THEN 'average_waiting_over_the_day.csv'
       WHEN contains(key, 'longest_waiting_time') THEN 'longest_waiting_time.csv'
       WHEN contains(key, 'average_waiting_by_location_by_routes') THEN 'average_waiting_by_location_by_routes.csv'
       WHEN contains(key, 'average_waiting_by_location') THEN 'average_waiting_by_location.csv'
  END
END
"""

REPORT_ROUTING_SQL = f"""
SELECT DISTINCT bucket, key, event_ts, starts_with(key, 'results/') AND ends_with(key, '.csv') AS fires,
       {_ROUTING_CASE} AS published_name
FROM result_files
"""

RESULT_PUBLICATION_SQL = f"""
WITH e AS (SELECT DISTINCT bucket, key, event_ts, {_ROUTING_CASE} AS published_name FROM result_files)
SELECT published_name, bucket, key, event_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY published_name ORDER BY event_ts DESC, bucket DESC, key DESC) AS rn
  FROM e WHERE published_name IS NOT NULL) WHERE rn = 1
"""

STREAM_PUBLICATION_SQL = f"""
WITH e AS (SELECT DISTINCT bucket, key, event_ts, {_ROUTING_CASE} AS published_name FROM result_files)
SELECT published_name, bucket, key, event_ts,
       lead(event_ts) OVER (PARTITION BY published_name ORDER BY event_ts, bucket, key) AS replaced_ts
FROM e WHERE published_name IS NOT NULL
"""
