"""Publication of staged report files under their stable names."""

from __future__ import annotations

import datetime
import os
import tempfile

from tramclock.operators import publication
from tramclock.plans.publication import publish_staged


def test_latest_staged_file_is_published_and_staged_files_stay(spark):
    staged = tempfile.mkdtemp(prefix="staged-")
    published = tempfile.mkdtemp(prefix="published-")
    files = {
        "results/average_waiting_minutes/old.csv": '"route_name","waiting_time"\n"64","10.0"\n',
        "results/average_waiting_minutes/new.csv": '"route_name","waiting_time"\n"64","12.5"\n',
        "results/average_waiting_by_location_by_routes/a.csv": '"location","route_name","waiting_time"\n"Centro","H","3"\n',
        "results/unknown/x.csv": '"a"\n"1"\n',
    }
    for key, text in files.items():
        path = os.path.join(staged, "bucket-a", key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write(text)
    t = datetime.datetime(2024, 4, 1, 10, 0)
    events = spark.createDataFrame(
        [
            ("bucket-a", "results/average_waiting_minutes/old.csv", t),
            ("bucket-a", "results/average_waiting_minutes/new.csv", t + datetime.timedelta(minutes=5)),
            ("bucket-a", "results/average_waiting_minutes/new.csv", t + datetime.timedelta(minutes=5)),
            ("bucket-a", "results/average_waiting_by_location_by_routes/a.csv", t),
            ("bucket-a", "results/unknown/x.csv", t),
            ("bucket-a", "results/average_waiting_minutes/new.csv.metadata", t + datetime.timedelta(hours=1)),
        ],
        "bucket string, key string, event_ts timestamp",
    )
    chosen = publication.latest_per_name(events)
    assert {(r["published_name"], r["key"]) for r in chosen.collect()} == {
        ("average_waiting_time_minutes.csv", "results/average_waiting_minutes/new.csv"),
        ("average_waiting_by_location_by_routes.csv", "results/average_waiting_by_location_by_routes/a.csv"),
    }
    done = publish_staged(spark, chosen, staged, published)
    assert len(done) == 2
    by_line = spark.read.option("header", True).csv(os.path.join(published, "average_waiting_time_minutes.csv"))
    assert [tuple(r) for r in by_line.collect()] == [("64", "12.5")]
    # Replaying the same choice gives the same published file; staged files stay where they were.
    publish_staged(spark, chosen, staged, published)
    assert [tuple(r) for r in spark.read.option("header", True).csv(
        os.path.join(published, "average_waiting_time_minutes.csv")).collect()] == [("64", "12.5")]
    assert all(os.path.exists(os.path.join(staged, "bucket-a", k)) for k in files)


def test_stream_publishes_landed_files_once_and_never_older_ones(spark):
    from tramclock.plans.publication import publish_stream

    staged, published, events, run = (tempfile.mkdtemp(prefix="live-") for _ in range(4))
    t = datetime.datetime(2024, 4, 1, 10)

    def land(name: str, text: str, minutes: int, folder: str = "longest_waiting_time") -> None:
        path = os.path.join(staged, "b", "results", folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as file:
            file.write(text)
        event = ("b", f"results/{folder}/{name}", t + datetime.timedelta(minutes=minutes))
        spark.createDataFrame([event, event], "bucket string, key string, event_ts timestamp").coalesce(1).write.mode("append").parquet(events)

    def run_stream() -> str:
        source = spark.readStream.schema("bucket string, key string, event_ts timestamp").parquet(events)
        return publish_stream(spark, source, run, staged, published)

    def public() -> str:
        with open(os.path.join(published, "longest_waiting_time.csv")) as file:
            return file.read()

    land("new.csv", "w\n9\n", 30)
    land("x.csv", "w\n1\n", 50, "unknown")
    log = run_stream()
    assert public() == "w\n9\n"
    land("late.csv", "w\n5\n", 10)
    spark.sql(f"DROP TABLE {log}")  # As after a restart in a new process.
    run_stream()
    assert public() == "w\n9\n"
    land("newest.csv", "w\n7\n", 40)
    run_stream()
    assert public() == "w\n7\n" and os.listdir(published).count("longest_waiting_time.csv") == 1
    assert sorted(r.key.rsplit("/", 1)[1] for r in spark.table(log).collect()) == ["late.csv", "new.csv", "newest.csv"]


def test_publication_log(spark, sf001):
    from tests.conftest import assert_same, duck
    from tramclock.plans import publication as jobs

    assert_same(jobs.stream_publication(spark, sf001), duck(sf001), jobs.STREAM_PUBLICATION_SQL)
