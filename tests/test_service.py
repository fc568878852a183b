"""Running times, connections and regularity against their expected SQL."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_same, duck
from tramclock.operators import service
from tramclock.plans import arrivals

CASES = [
    (arrivals.running_times, arrivals.RUNNING_TIMES_SQL),
    (arrivals.transfer_waits, arrivals.TRANSFER_WAITS_SQL),
    (arrivals.waits_against_timetable, arrivals.WAITS_AGAINST_TIMETABLE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, query, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(query(spark, folder), duck(folder), sql)


def test_connections_are_strictly_later_and_in_time(spark):
    rows = [("s", 1, 17_990), ("s", 1, 17_990), ("s", 1, 60_000), ("s", 2, 17_990), ("s", 2, 18_010), ("s", 3, 40_000), ("", 4, 18_000)]
    found = service.transfer_waits(spark.createDataFrame(rows, "stop_id string, route_id int, arrival_ts long")).collect()
    by_pair = {(r.from_route, r.to_route): (r.n, r.missed, r.wait) for r in found}
    assert by_pair[1, 2] == (2, 1, 20.0) and by_pair[2, 3] == (0, 2, None) and by_pair[3, 1] == (0, 1, None) and len(by_pair) == 6


def test_regular_timetable_run_in_pairs(spark):
    # Planned every 600 seconds; every second vehicle comes 300 seconds late.
    rows = [("s", 1, 600 * i + 300 * (i % 2), 300 * (i % 2)) for i in range(101)]
    found = service.waits_against_timetable(spark.createDataFrame(rows, "stop_id string, route_id int, arrival_ts long, arrival_delay int")).collect()
    assert [(r.n, r.actual, r.scheduled) for r in found] == [(101, (900**2 + 300**2) / 2400, 300.0)]
