"""Feed-entity queries against their expected SQL at sf0.01."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_same, duck
from tramclock.plans import feed

CASES = [
    (feed.trip_update_entities, feed.TRIP_UPDATE_ENTITIES_SQL),
    (feed.stop_updates, feed.STOP_UPDATES_SQL),
    (feed.candidate_waits, feed.CANDIDATE_WAITS_SQL),
    (feed.nearest_waits, feed.NEAREST_WAITS_SQL),
    (feed.unbounded_waits, feed.UNBOUNDED_WAITS_SQL),
    (feed.route_id_rejects, feed.ROUTE_ID_REJECTS_SQL),
    (feed.local_partitions, feed.LOCAL_PARTITIONS_SQL),
    (feed.local_partitions_zoned, feed.LOCAL_PARTITIONS_ZONED_SQL),
    (feed.snapshot_health, feed.SNAPSHOT_HEALTH_SQL),
    (feed.late_snapshots, feed.LATE_SNAPSHOTS_SQL),
    (feed.duplicate_snapshots, feed.DUPLICATE_SNAPSHOTS_SQL),
    (feed.stop_sequence_disorder, feed.STOP_SEQUENCE_DISORDER_SQL),
    (feed.avg_wait_by_route_direction, feed.AVG_WAIT_BY_ROUTE_DIRECTION_SQL),
    (feed.headways, feed.HEADWAYS_SQL),
    (feed.delay_by_route, feed.DELAY_BY_ROUTE_SQL),
    (feed.cancelled_trip_share, feed.CANCELLED_TRIP_SHARE_SQL),
    (feed.prediction_drift, feed.PREDICTION_DRIFT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, query, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(query(spark, folder), duck(folder), sql)
