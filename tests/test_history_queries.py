"""Fact-history queries against their expected SQL at sf0.01."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_same, duck
from tramclock.plans import history as h

CASES = [
    (h.fact_scan, h.FACT_SCAN_SQL),
    (h.stop_route_totals, h.STOP_ROUTE_TOTALS_SQL),
    (h.avg_wait_by_line, h.AVG_WAIT_BY_LINE_SQL),
    (h.avg_wait_by_area, h.AVG_WAIT_BY_AREA_SQL),
    (h.avg_wait_by_area_line, h.AVG_WAIT_BY_AREA_LINE_SQL),
    (h.longest_wait, h.LONGEST_WAIT_SQL),
    (h.avg_wait_last_week, h.AVG_WAIT_LAST_WEEK_SQL),
    (h.avg_wait_by_hour, h.AVG_WAIT_BY_HOUR_SQL),
    (h.report_rollup, h.REPORT_ROLLUP_SQL),
    (h.avg_wait_by_route_hour, h.AVG_WAIT_BY_ROUTE_HOUR_SQL),
    (h.avg_wait_by_route_date, h.AVG_WAIT_BY_ROUTE_DATE_SQL),
    (h.rolling_week_wait_by_route, h.ROLLING_WEEK_WAIT_BY_ROUTE_SQL),
    (h.hourly_wait_change, h.HOURLY_WAIT_CHANGE_SQL),
    (h.peak_hour_by_route, h.PEAK_HOUR_BY_ROUTE_SQL),
    (h.worst_stops_top_k, h.WORST_STOPS_TOP_K_SQL),
    (h.longest_waits_top_k, h.LONGEST_WAITS_TOP_K_SQL),
    (h.stop_rank_within_route, h.STOP_RANK_WITHIN_ROUTE_SQL),
    (h.wait_band_histogram, h.WAIT_BAND_HISTOGRAM_SQL),
    (h.route_service_presence, h.ROUTE_SERVICE_PRESENCE_SQL),
    (h.service_gaps, h.SERVICE_GAPS_SQL),
    (h.avg_wait_by_area_hour, h.AVG_WAIT_BY_AREA_HOUR_SQL),
    (h.wait_anomalies, h.WAIT_ANOMALIES_SQL),
    (h.misfiled_fact_files, h.MISFILED_FACT_FILES_SQL),
    (h.late_fact_files, h.LATE_FACT_FILES_SQL),
    (h.unknown_stops, h.UNKNOWN_STOPS_SQL),
    (h.unknown_routes, h.UNKNOWN_ROUTES_SQL),
    (h.dimension_key_conflicts, h.DIMENSION_KEY_CONFLICTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, query, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(query(spark, folder), duck(folder), sql)
