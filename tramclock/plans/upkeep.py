"""Jobs that keep a long-running fact store and its published reports in order.

- ``repair_history``: the landed fact history rebuilt as one clean table.
- ``diff_reports``: what changed between two refreshes; only changed reports are published again.
- ``run_weeks``: the regular run, week after week over one store, with a ledger of what each run added.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tramclock import runtime
from tramclock.functions import file_stem_epoch, local_date, local_hour
from tramclock.functions.time import LOCAL_SHIFT_S
from tramclock.operators import reports as report_ops
from tramclock.operators.fact_quality import scanned_facts
from tramclock.operators.waits import accepted_wait
from tramclock.plans.ingest import REPORT_REFRESH_SQL, ingest_snapshots
from tramclock.sinks import fact_store, publish, tables
from tramclock.sources.tables import read_table
from tramclock.streaming import ingest as stream

LEDGER = "run_date date, files long, rejected long, facts long, total_facts long, longest_wait long"


def repair_history(spark: SparkSession, landed: DataFrame, store: str, table: str) -> str:
    """Rebuild landed facts as one row per snapshot, stop and route, filed under the hour in their file's name.

    Rows without a route or with an impossible wait go to ``rejects`` with the reason. ``table`` is switched to the
    new version once that is complete. Returns the folder of the rejects.
    """
    facts = scanned_facts(landed)
    reason = F.when(F.col("snapshot_ts").isNull(), "file name").when(F.col("route_id").isNull(), "route")
    reason = reason.when(~F.coalesce(accepted_wait(F.col("waiting_time")), F.lit(False)), "wait")
    judged = facts.withColumn("reason", reason)
    clean = judged.where("reason IS NULL").groupBy(*fact_store.KEY).agg(F.min("waiting_time").alias("waiting_time"))
    placed = clean.withColumns({"date": local_date(F.col("snapshot_ts")), "hour": local_hour(F.col("snapshot_ts"))})
    rejects = tables.write_version(judged.where("reason IS NOT NULL"), f"{store}/rejects")
    version = tables.version_path(f"{store}/facts")
    fact_store.write_facts(placed, version)
    tables.point_table(spark, table, version)
    return rejects


def diff_reports(
    spark: SparkSession, facts: DataFrame, locations: DataFrame, routes: DataFrame, out: str, as_of: str | None = None
) -> DataFrame:
    """Report rows that the facts of one day, by default the last, added or removed.

    Publishes the reports with such rows under ``out`` and leaves the others there untouched.
    """
    day = F.lit(as_of).cast("date") if as_of else facts.select(F.max("date")).scalar()
    split = facts.where(F.col("date") <= day).withColumn("latest", F.col("date") == day)
    totals = spark.read.parquet(tables.write_version(report_ops.totals_with_longest(split, "stop_id", "route_id", "latest"), f"{out}/totals"))
    later = report_ops.four_reports_from_totals(totals, locations, routes)
    later = spark.read.parquet(tables.write_version(later, f"{out}/results"))
    earlier = report_ops.four_reports_from_totals(totals.where("NOT latest"), locations, routes)
    both = later.withColumn("copies", F.lit(1)).unionByName(earlier.withColumn("copies", F.lit(-1)))
    more = both.groupBy(*later.columns).agg(F.sum("copies").cast("int").alias("more")).where("more != 0")
    change = F.when(F.col("more") > 0, "added").otherwise("removed")
    changes = more.select(*later.columns, F.explode(F.array_repeat(change, F.abs("more"))).alias("change"))
    changes = spark.read.parquet(tables.write_version(changes, f"{out}/changes"))
    publish.publish_reports(later, out, {r.report for r in changes.select("report").distinct().collect()})
    return changes


def merge_fact_files(spark: SparkSession, landed: DataFrame, store: str, table: str) -> list[tuple]:
    """Merge landed fact files, one for each snapshot, into few files per date and hour; returns the hours written.

    A fact's snapshot time stands only in its file's name, so it becomes the column ``snapshot_ts``; nothing else changes.
    Files merged before are skipped, and hours without new files stay untouched. Readers of ``table`` move to merged files
    once these are complete, and a later process continues the store from its manifest.
    """
    columns = ["stop_id", "route_id", "waiting_time", "snapshot_ts", "date", "hour"]
    facts = landed.withColumn("snapshot_ts", file_stem_epoch(F.col("file_name")) - LOCAL_SHIFT_S).select(*columns)
    known = tables.open_partitioned(spark, table, f"{store}/facts")
    if known:
        merged = spark.table(table).select("date", "hour", "snapshot_ts").distinct()
        facts = facts.join(merged, [facts[c].eqNullSafe(merged[c]) for c in merged.columns], "left_anti")
    facts = facts.persist()
    try:
        hours = fact_store.touched_hours(facts)
        if hours:
            both = facts
            if known:
                both = facts.unionByName(spark.table(table).filter(tables.partition_filter(fact_store.HOURS, hours)))
            tables.replace_partitions(spark, table, f"{store}/facts", both, fact_store.HOURS, values=hours)
        return hours
    finally:
        facts.unpersist()


def week_of(landed_ts: Column) -> Column:
    """The UTC Monday on or before an instant."""
    days = F.floor(F.unix_micros(landed_ts) / 86_400_000_000).cast("int")
    return F.date_from_unix_date(days - F.pmod(days + 3, F.lit(7)))


def run_weeks(spark: SparkSession, landed: DataFrame, locations: DataFrame, routes: DataFrame, store: str, table: str) -> DataFrame:
    """Run ingest and report refresh once for each week in which files landed, oldest first, over one store.

    Each run reads only its own week's files, and its reports come from all-time totals. Returns the ledger: a row per run. A run in the ledger isn't repeated, and one that stopped before its entry was
    written is simply run again.
    """
    first = landed.groupBy("file_name").agg(week_of(F.min("landed_ts")).alias("run_date"))
    weeks = first.where("run_date IS NOT NULL").groupBy("run_date").agg(F.count("*").alias("files")).orderBy("run_date").collect()
    done: dict[date, int] = {}
    try:
        done = {r.run_date: r.total_facts for r in spark.read.schema(LEDGER).parquet(f"{store}/ledger").collect()}
    except AnalysisException:
        spark.createDataFrame([], LEDGER).write.parquet(f"{store}/ledger")
    before = max(done.values(), default=0)
    totals_table = f"{table}_totals"

    def hour_totals(merged: DataFrame, touched: list[tuple]) -> None:
        stream.write_hour_totals_and_moves(merged, touched, totals_table, store)

    for week in weeks:
        if week.run_date in done:
            continue
        monday = (week.run_date - date(1970, 1, 1)).days * 86_400
        in_week = F.col("landed_ts").between(F.timestamp_seconds(F.lit(monday)), F.timestamp_micros(F.lit((monday + 7 * 86_400) * 1_000_000 - 1)))
        outputs = ingest_snapshots(spark, landed.where(in_week), store, table, hour_totals)
        totals = stream.all_time_totals(spark, store)
        stream.publish_reports(spark, totals, locations, routes, f"{store}/reports")
        total, longest = totals.agg(F.coalesce(F.sum("n"), F.lit(0)), F.max("longest")).first()
        rejected = spark.read.parquet(outputs["quarantine"]).where(in_week).count()
        entry = (week.run_date, week.files, rejected, total - before, total, longest)
        spark.createDataFrame([entry], LEDGER).coalesce(1).write.mode("append").parquet(f"{store}/ledger")
        before = total
    return spark.read.schema(LEDGER).parquet(f"{store}/ledger")


# ---------------------------------------------------------------------------------------------
# Jobs over a table folder.


def fact_history_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed fact history as one clean table, without repeats, misfiled hours and impossible waits."""
    store = runtime.new_run_dir(spark, "fact_history_repair")
    table = runtime.run_table(store, "repaired_facts")
    repair_history(spark, read_table(spark, tables_dir, "stops_feed"), store, table)
    return spark.table(table).select(*fact_store.COLUMNS)


def fact_store_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed fact files merged by date and hour, read back as facts and total wait of each snapshot."""
    store = runtime.new_run_dir(spark, "fact_store_compaction")
    table = runtime.run_table(store, "merged_facts")
    merge_fact_files(spark, read_table(spark, tables_dir, "stops_feed"), store, table)
    return spark.table(table).groupBy("date", "hour", "snapshot_ts").agg(F.count("*").alias("facts"), F.sum("waiting_time").alias("total_wait"))


def report_diff(spark: SparkSession, tables_dir: str, as_of: str | None = None, out: str | None = None) -> DataFrame:
    """Report rows that changed with the facts of the last day (or ``as_of``); ``out`` holds the published reports."""
    facts, locations, routes = (read_table(spark, tables_dir, name) for name in ("stops_feed", "locations", "routes"))
    return diff_reports(spark, facts, locations, routes, out or runtime.new_run_dir(spark, "report_diff"), as_of)


def scheduled_run_series(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Weekly runs over all landed feed files; ``store`` continues an earlier series."""
    run = store or runtime.new_run_dir(spark, "scheduled_run_series")
    landed, locations, routes = (read_table(spark, tables_dir, name) for name in ("feed_files", "locations", "routes"))
    return run_weeks(spark, landed, locations, routes, run, runtime.run_table(run, "wait_facts"))


# ---------------------------------------------------------------------------------------------
# Expected results as DuckDB SQL over the same tables.

FACT_HISTORY_REPAIR_SQL = """
WITH f AS (
  SELECT CAST(split_part(file_name, '.', 1) AS BIGINT) AS stem, coalesce(stop_id, '') AS stop_id, route_id, waiting_time
  FROM stops_feed WHERE route_id IS NOT NULL AND waiting_time > 0 AND waiting_time < 18000
)
SELECT stem - 7200 AS snapshot_ts, stop_id, route_id, min(waiting_time) AS waiting_time,
       DATE '1970-01-01' + CAST(stem // 86400 AS INTEGER) AS date, CAST(stem % 86400 // 3600 AS INTEGER) AS hour
FROM f GROUP BY stem, stop_id, route_id
"""

FACT_STORE_COMPACTION_SQL = """
SELECT date, hour, CAST(split_part(file_name, '.', 1) AS BIGINT) - 7200 AS snapshot_ts, count(*) AS facts,
       CAST(sum(waiting_time) AS BIGINT) AS total_wait
FROM stops_feed GROUP BY ALL
"""

_LATER = REPORT_REFRESH_SQL.replace("avg(waiting_time)", "sum(waiting_time) / count(*)")
_EARLIER = _LATER.replace("FROM stops_feed", "FROM (FROM stops_feed WHERE date < (SELECT max(date) FROM stops_feed))")
REPORT_DIFF_SQL = f"""
WITH later AS ({_LATER}), earlier AS ({_EARLIER})
SELECT *, 'added' AS change FROM (FROM later EXCEPT ALL FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (FROM earlier EXCEPT ALL FROM later)
"""
