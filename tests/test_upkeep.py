"""Arrival history and the jobs that keep the fact store and its reports in order."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck, rows_of_spark
from tramclock.plans import arrivals, history, landed, upkeep

CASES = [
    (arrivals.arrival_history, arrivals.ARRIVAL_HISTORY_SQL),
    (arrivals.wait_accuracy, arrivals.WAIT_ACCURACY_SQL),
    (upkeep.fact_history_repair, upkeep.FACT_HISTORY_REPAIR_SQL),
    (upkeep.report_diff, upkeep.REPORT_DIFF_SQL),
    (upkeep.fact_store_compaction, upkeep.FACT_STORE_COMPACTION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, query, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(query(spark, folder), duck(folder), sql)


def test_only_changed_reports_are_published(spark, tmp_path):
    facts = spark.createDataFrame(
        [("a", 1, 60, "2024-03-01"), ("a", 1, 60, "2024-03-02")], "stop_id string, route_id int, waiting_time long, date string"
    ).selectExpr("stop_id", "route_id", "waiting_time", "CAST(date AS date) AS date")
    locations = spark.createDataFrame([("a", "Centre")], "stop_id string, location string")
    routes = spark.createDataFrame([(1, "One")], "route_id int, route_name string")
    assert upkeep.diff_reports(spark, facts, locations, routes, str(tmp_path)).count() == 0
    assert not (tmp_path / "published").exists()
    more = facts.union(facts.selectExpr("stop_id", "route_id", "waiting_time * 0 + 50", "date + 1"))
    changes = upkeep.diff_reports(spark, more, locations, routes, str(tmp_path)).collect()
    assert {r.report for r in changes} == {"average_waiting_minutes", "average_waiting_by_location", "average_waiting_by_location_by_routes"}
    assert len([f for f in os.listdir(tmp_path / "published") if not f.startswith(".")]) == 3


def test_merging_fact_files_again_adds_only_new_ones(spark, sf0001, tmp_path):
    landed = spark.read.parquet(f"{sf0001}/stops_feed.parquet").drop("snapshot_ts")
    first = F.crc32("file_name") % 3 > 0
    store = str(tmp_path)
    hours = upkeep.merge_fact_files(spark, landed.where(first), store, "merged_twice")
    assert sorted(hours) == sorted(tuple(r) for r in landed.where(first).select("date", "hour").distinct().collect())
    assert upkeep.merge_fact_files(spark, landed.where(first), store, "merged_twice") == []
    spark.sql("DROP TABLE merged_twice")
    late = upkeep.merge_fact_files(spark, landed, store, "merged_twice")
    assert sorted(late) == sorted(tuple(r) for r in landed.where(~first).select("date", "hour").distinct().collect())
    columns = ["stop_id", "route_id", "waiting_time", "date", "hour"]
    assert rows_of_spark(spark.table("merged_twice").select(*columns)) == rows_of_spark(landed.select(*columns))


def test_weekly_runs_read_only_their_week(spark, sf001, monkeypatch):
    plans = []
    ingest_week = upkeep.ingest_snapshots

    def watched(spark, landed, *args):
        plans.append(landed._jdf.queryExecution().executedPlan().toString())
        return ingest_week(spark, landed, *args)

    monkeypatch.setattr(upkeep, "ingest_snapshots", watched)
    upkeep.scheduled_run_series(spark, sf001)
    assert plans and all("PushedFilters: [IsNotNull(landed_ts), GreaterThan" in plan for plan in plans)


def test_folders_are_registered_once(spark, sf0001, tmp_path):
    landed = spark.read.parquet(f"{sf0001}/stops_feed.parquet")
    cut = landed.select(F.percentile_approx("hour", 0.5)).first()[0]
    landed.where(F.col("hour") <= cut).write.partitionBy("date", "hour").parquet(str(tmp_path / "facts"))
    history.registered_partitions(spark, str(tmp_path / "facts"), "registered")
    landed.where(F.col("hour") > cut).write.mode("append").partitionBy("date", "hour").parquet(str(tmp_path / "facts"))
    found = history.registered_partitions(spark, str(tmp_path / "facts"), "registered")
    expected = landed.groupBy("date", "hour").agg(F.count_distinct("file_name"), F.count("*"))
    assert rows_of_spark(found) == rows_of_spark(expected)
