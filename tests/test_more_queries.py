"""Archive changes and reply conflicts against expected SQL; approximate and learned queries against
their acceptance rules."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_same, duck
from tramclock.plans import feed, history, landed

CASES = [
    (landed.static_stop_changes, landed.STATIC_STOP_CHANGES_SQL),
    (landed.geocode_reply_conflicts, landed.GEOCODE_REPLY_CONFLICTS_SQL),
    (landed.route_name_changes, landed.ROUTE_NAME_CHANGES_SQL),
    (landed.stop_load_rejects, landed.STOP_LOAD_REJECTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, query, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(query(spark, folder), duck(folder), sql)


def test_wait_quantiles_are_actual_values_within_rank_error(spark, sf001):
    con = duck(sf001)
    got = {r["route_id"]: r for r in history.approx_wait_quantiles_by_route(spark, sf001).collect()}
    facts = con.sql(
        "SELECT route_id, waiting_time FROM stops_feed WHERE waiting_time > 0 AND waiting_time < 18000"
    ).fetchall()
    by_route: dict = {}
    for route, w in facts:
        by_route.setdefault(route, []).append(w)
    assert set(got) == set(by_route)
    for route, values in by_route.items():
        n = len(values)
        row = got[route]
        assert row["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[col]
            assert v in values
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_distinct_stops_within_five_percent(spark, sf001):
    exact = dict(
        duck(sf001).sql(
            "SELECT route_id, count(DISTINCT stop_id) FROM stops_feed WHERE route_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = {r["route_id"]: r["stops"] for r in history.approx_distinct_stops_by_route(spark, sf001).collect()}
    assert set(got) == set(exact)
    for route, n in exact.items():
        assert abs(got[route] - n) <= 0.05 * n


def test_distinct_trips_within_five_percent(spark, sf001):
    exact = dict(
        duck(sf001).sql(
            "SELECT CAST(DATE '1970-01-01' + CAST(floor((snapshot_ts + 7200) / 86400) AS INTEGER) AS DATE), "
            "count(DISTINCT trip_update.trip.trip_id) FROM trip_updates "
            "WHERE trip_update IS NOT NULL AND trip_update.trip.trip_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = {r["date"]: r["trips"] for r in feed.approx_distinct_trips_by_date(spark, sf001).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_training_mean(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    con = duck(folder)
    rows = con.sql(
        "SELECT route_id, hour, date, waiting_time FROM stops_feed "
        "WHERE route_id IS NOT NULL AND waiting_time > 0 AND waiting_time < 18000"
    ).fetchall()
    end = max(r[2] for r in rows)
    import datetime

    start = end - datetime.timedelta(days=6)
    train = [r for r in rows if r[2] < start]
    test = [r for r in rows if r[2] >= start]

    def means(rs, key):
        acc: dict = {}
        for r in rs:
            s = acc.setdefault(key(r), [0, 0])
            s[0] += r[3]
            s[1] += 1
        return {k: s / c for k, (s, c) in acc.items()}

    pair_train = means(train, lambda r: (r[0], r[1]))
    route_train = means(train, lambda r: r[0])
    actual = means(test, lambda r: (r[0], r[1]))
    got = {(r["route_id"], r["hour"]): r["predicted"] for r in history.wait_forecast(spark, folder).collect()}
    assert set(got) == set(actual)
    base = [abs(pair_train.get(k, route_train.get(k[0], 0.0)) - a) for k, a in actual.items()]
    ours = [abs(got[k] - a) for k, a in actual.items()]
    assert sum(ours) / len(ours) <= sum(base) / len(base) + 1e-9


def test_zones_are_a_kmeans_fixed_point(spark, sf001):
    zones = {r["stop_id"]: r["zone"] for r in landed.stop_zone_clustering(spark, sf001).collect()}
    pts = duck(sf001).sql(
        "SELECT stop_id, TRY_CAST(stop_lon AS DOUBLE), TRY_CAST(stop_lat AS DOUBLE) FROM ("
        " SELECT *, row_number() OVER (PARTITION BY stop_id ORDER BY line_no) rn FROM static_stops"
        " WHERE archive = (SELECT max(archive) FROM static_stops)) WHERE rn = 1"
        " AND TRY_CAST(stop_lon AS DOUBLE) IS NOT NULL AND TRY_CAST(stop_lat AS DOUBLE) IS NOT NULL"
    ).fetchall()
    assert set(zones) == {p[0] for p in pts}
    assert set(zones.values()) == set(range(20))
    members: dict = {}
    for sid, x, y in pts:
        members.setdefault(zones[sid], []).append((x, y))
    centre = {z: (sum(p[0] for p in ps) / len(ps), sum(p[1] for p in ps) / len(ps)) for z, ps in members.items()}
    for sid, x, y in pts:
        own = (x - centre[zones[sid]][0]) ** 2 + (y - centre[zones[sid]][1]) ** 2
        best = min((x - cx) ** 2 + (y - cy) ** 2 for cx, cy in centre.values())
        assert own <= best * (1 + 1e-9) + 1e-18
