"""Static archives and dimension files read from real files written by the test."""

from __future__ import annotations

import os
import struct
import tempfile
import zipfile

from tramclock.operators import dimensions
from tramclock.sources.archives import read_archive_rejects, read_static_routes, read_static_stops
from tramclock.sources.dimension_csv import read_routes_csv

STOPS_TXT = (
    "﻿stop_id,stop_code,stop_name,stop_desc,stop_lat,stop_lon,location_type,parent_station\n"
    '0701,70,"Piazza, Nord",,43.81,11.20,0,\n'
    '0702,,"Via ""Lunga""",,43.8100,11.2100,0,\n'
    "0701,70,Doppia,,43.81,11.20,0,\n"
)
ROUTES_TXT = 'route_id,agency_id,route_short_name,route_long_name,route_type,route_color\n007,A,"""64""",Long,3,FF0000\nMEA,A,M,Metro,1,\n'


def f32(v: float) -> float:
    return struct.unpack("<f", struct.pack("<f", v))[0]


def _zip(folder: str, name: str, members: dict[str, str]) -> None:
    with zipfile.ZipFile(os.path.join(folder, name), "w") as zf:
        for member, text in members.items():
            zf.writestr(member, text)


def test_archive_members_read_by_header(spark):
    folder = tempfile.mkdtemp(prefix="gtfs-")
    _zip(folder, "gtfs_20240101.zip", {"stops.txt": STOPS_TXT, "routes.txt": ROUTES_TXT})
    _zip(folder, "gtfs_20240201.zip", {"stops.txt": STOPS_TXT.replace("Doppia", "Tripla")})
    stops = sorted(tuple(r) for r in read_static_stops(spark, folder).collect())
    assert stops[0] == ("gtfs_20240101.zip", 1, "0701", "70", "Piazza, Nord", "", "43.81", "11.20", "0", "")
    assert stops[1][4] == 'Via "Lunga"'
    assert len(stops) == 6
    routes = dimensions.clean_static_routes(read_static_routes(spark, folder)).collect()
    assert sorted((r["route_id"], r["route_id_int"], r["route_name"]) for r in routes) == [("007", 7, "64"), ("MEA", None, "M")]


def test_unreadable_archives_are_rejects(spark):
    folder = tempfile.mkdtemp(prefix="gtfs-")
    _zip(folder, "gtfs_20240101.zip", {"stops.txt": STOPS_TXT})
    _zip(folder, "gtfs_20240201.zip", {"routes.txt": ROUTES_TXT})
    _zip(folder, "gtfs_20240301.zip", {"stops.txt": STOPS_TXT.encode("utf-16")})
    # Deliberately corrupted for the test.
    with open(os.path.join(folder, "gtfs_20240401.zip"), "wb") as fh:
        fh.write(b"PK not a zip")
    rejects = {r.archive[5:13]: r.reason for r in read_archive_rejects(spark, folder, "stops.txt").collect()}
    assert rejects == {"20240201": "no such member", "20240301": "not UTF-8", "20240401": "unreadable archive"}
    assert read_static_stops(spark, folder).count() == 3


def test_routes_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="routes-")
    with open(os.path.join(folder, "routes.csv"), "w") as fh:
        fh.write('7,"64"\n8,"N, 1"\n')
    assert sorted(tuple(r) for r in read_routes_csv(spark, folder).collect()) == [(7, "64"), (8, "N, 1")]


def test_locations_csv_reads_float_coordinates(spark):
    from tramclock.sources.dimension_csv import read_locations_csv

    folder = tempfile.mkdtemp(prefix="locations-")
    with open(os.path.join(folder, "locations.csv"), "w") as fh:
        fh.write('0701,"Piazza, Nord",43.81,11.2,Centro\n0702,Via,,,\n')
    rows = sorted(tuple(r) for r in read_locations_csv(spark, folder).collect())
    assert rows == [("0701", "Piazza, Nord", f32(43.81), f32(11.2), "Centro"), ("0702", "Via", None, None, None)]


def test_large_members_come_in_batches(spark, monkeypatch):
    from tramclock.sources import archives

    monkeypatch.setattr(archives, "ROWS_PER_BATCH", 4)
    folder = tempfile.mkdtemp(prefix="gtfs-")
    _zip(folder, "gtfs_20240101.zip", {"stops.txt": "stop_name,stop_id\n" + "".join(f'"a\n{i}",{i}\n\n' for i in range(10)) + "short\n"})
    with open(os.path.join(folder, "gtfs_20240101.zip"), "rb") as file:
        batches = [*archives._member_batches("x", file.read(), "stops.txt", ["stop_id", "stop_name", "stop_lat"])]
    assert [len(b) for b in batches] == [4, 4, 3]
    rows = [row for batch in batches for row in batch]
    assert rows[1] == {"archive": "x", "line_no": 3, "stop_id": "1", "stop_name": "a\n1", "stop_lat": None}
    assert rows[-1] == {"archive": "x", "line_no": 21, "stop_id": None, "stop_name": "short", "stop_lat": None}
