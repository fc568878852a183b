"""Hand-made feed with worked answers: every trap of the wait computation and the four reports."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from tramclock.functions import local_date, local_hour
from tramclock.functions.time import zoned_wall_clock
from tramclock.operators import reports

A, B = 1600000000, 1600036200

# (snapshot, entity, route text, [(stop, seconds after the snapshot or None), ...]) in array order.
FEED = [
    (A, "e1", "10", [("S1", 30), ("S2", 120), ("S3", 301), ("S4", 18000)]),
    (A, "e2", "10", [("S1", None), ("S2", 61), ("S3", 400), ("S4", 17999)]),
    (A, "e3", "20", [("S1", 5), ("S2", 0), ("S3", -10), ("S9", 50), ("S4", None), ("S1", 1)]),
    (A, "e4", "30", [("S1", 10), ("S2", 200)]),
    (A, "e5", "40", [("S1", 10), ("S2", 500)]),
    (A, "e6", "20", [("S2", 7)]),
    (A, "e7", "20", []),
    (B, "e1", "10", [("S1", 10), ("S2", 102)]),
]


@pytest.fixture(scope="module")
def dims(spark):
    locations = spark.createDataFrame(
        [("S1", "Centro"), ("S2", "Centro"), ("S3", "Centro"), ("S4", "Porto"), ("S5", "Collina")],
        "stop_id string, location string",
    )
    routes = spark.createDataFrame([(10, "64"), (20, "H"), (99, "N1")], "route_id int, route_name string")
    return locations, routes


NEAREST = [
    (A, "S1", 20, 1), (A, "S2", 10, 61), (A, "S2", 30, 200), (A, "S2", 40, 500),
    (A, "S3", 10, 301), (A, "S4", 10, 17999), (A, "S9", 20, 50), (B, "S2", 10, 102),
]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_local_partitions_fixed_and_zoned(spark):
    df = spark.createDataFrame([(1610749800,)], "ts long")
    ts = F.col("ts")
    wall = zoned_wall_clock(ts, "Europe/Rome")
    row = df.select(local_date(ts), local_hour(ts), F.to_date(wall), F.hour(wall)).first()
    assert tuple(row) == (datetime.date(2021, 1, 16), 0, datetime.date(2021, 1, 15), 23)


def test_times_ignore_the_session_zone(spark):
    df = spark.createDataFrame([(A,), (B,)], "ts long")
    ts = F.col("ts")
    before = df.select(local_date(ts), local_hour(ts), F.hour(zoned_wall_clock(ts, "Europe/Rome"))).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = df.select(local_date(ts), local_hour(ts), F.hour(zoned_wall_clock(ts, "Europe/Rome"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
