"""Physical plans: pruning at the scan, broadcast dimensions, partition pruning, no Python after scans."""

from __future__ import annotations

import io
import os
import tempfile
from contextlib import redirect_stdout

from tramclock.operators import reports
from tramclock.operators.spatial import polygon_cells, polygon_edges
from tramclock.plans import feed, history


def plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_wait_scan_reads_only_the_fields_it_uses(spark, sf001):
    text = plan(feed.nearest_waits(spark, sf001))
    schema = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert "route_id" in schema and "stop_id" in schema and "time" in schema
    for unused in ("departure", "delay", "trip_id", "vehicle_position", "stop_sequence"):
        assert unused not in schema


def test_area_report_broadcasts_the_dimension(spark, sf001):
    text = plan(history.avg_wait_by_area(spark, sf001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_reports_run_no_python(spark, sf001):
    for query in (history.avg_wait_by_area_line, history.report_rollup, feed.nearest_waits, history.service_gaps):
        text = plan(query(spark, sf001))
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text and "MapInArrow" not in text


def test_last_week_prunes_date_partitions(spark, sf001):
    folder = tempfile.mkdtemp(prefix="facts-")
    facts = spark.read.parquet(os.path.join(sf001, "stops_feed.parquet"))
    facts.write.partitionBy("date").parquet(f"{folder}/facts")
    stored = spark.read.parquet(f"{folder}/facts")
    routes = spark.read.parquet(os.path.join(sf001, "routes.parquet"))
    text = plan(reports.avg_wait_last_week(stored, routes, "2024-04-10"))
    scan = next(line for line in text.splitlines() if line.startswith("PartitionFilters"))
    assert "date" in scan and "2024-04-04" in scan


def test_longest_waits_top_k_shuffles_only_candidate_rows(spark, sf001):
    text = plan(history.longest_waits_top_k(spark, sf001))
    assert "TakeOrderedAndProject" in text or "Limit" in text


def test_rings_are_joined_once_per_polygon(spark, sf001):
    areas = spark.read.parquet(os.path.join(sf001, "areas.parquet"))
    assert polygon_cells(areas).columns == ["area_id", "size", "cx", "cy"]
    assert polygon_edges(areas).count() == areas.count()


def test_feed_quality_reads_one_field_of_the_updates(spark, sf001):
    for query in (feed.snapshot_health, feed.stop_sequence_disorder, feed.trip_update_entities):
        schema = next(line for line in plan(query(spark, sf001)).splitlines() if line.startswith("ReadSchema"))
        assert "stop_time_update:array<struct<stop_sequence:bigint>>" in schema, schema
