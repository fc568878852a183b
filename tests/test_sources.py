"""Sources read from real files: protobuf snapshots and landed CSV facts, written by the test."""

from __future__ import annotations

import datetime
import os
import struct
import tempfile

from pyspark.sql import functions as F

from tramclock.operators import waits
from tramclock.operators.fact_quality import scanned_facts
from tramclock.operators.feed_decode import entity_view
from tramclock.sources import feed
from tramclock.sources.facts_csv import read_landed_facts

# A minimal protobuf wire writer, independent of the decoder's message classes.


def _varint(n: int) -> bytes:
    out = bytearray()
    n &= (1 << 64) - 1
    while True:
        b = n & 0x7F
        n >>= 7
        out.append(b | (0x80 if n else 0))
        if not n:
            return bytes(out)


def _field(number: int, value) -> bytes:
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, str):
        return _field(number, value.encode())
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3 | 0) + _varint(value)


def _msg(*fields) -> bytes:
    return b"".join(_field(n, v) for n, v in fields)


HEADER = _msg((1, "2.0"), (3, 1600000095))
TRIP_ENTITY = _msg(
    (1, "e1"),
    (3, _msg(
        (1, _msg((1, "t1"), (5, "007"), (4, 3), (6, 1))),
        (2, _msg((1, 3), (2, _msg((2, 1600000030))), (4, "S1"))),
        (2, _msg((1, 1), (2, _msg((1, -20), (2, 1600000120))), (4, "S2"))),
        (2, _msg((1, 2), (4, "S3"), (5, 1))),
        (2, _msg((1, 4), (2, _msg((2, 1600000050))))),
    )),
)
VEHICLE_ENTITY = _msg((1, "v1"), (4, _msg((2, _msg((1, 43.5), (2, 11.25))))))
FULL = _msg((1, HEADER), (2, TRIP_ENTITY), (2, VEHICLE_ENTITY))


def _files(spark, payloads: dict[str, bytes]):
    landed = datetime.datetime(2020, 9, 13, 12, 30)
    rows = [(name, landed, bytearray(p)) for name, p in payloads.items()]
    return spark.createDataFrame(rows, "file_name string, landed_ts timestamp, payload binary")


def test_decoder_reads_entities_and_rejects_bad_files(spark):
    payloads = {
        "1600000000.pb": FULL,
        "1600000060.pb": FULL[:-5],  # truncated inside the last entity
        "1600000120.pb": b"",
        "1600000180.pb": b"<html><body>502 Bad Gateway</body></html>",  # made up for the test
        "1600000240.pb": _msg((2, TRIP_ENTITY)),  # no header: a required field is missing
        "1600000300.pb": _msg((1, HEADER), (2, TRIP_ENTITY)),  # cut at an entity boundary: complete
    }
    decoded = feed.decode_files(_files(spark, payloads).unionByName(_files(spark, {"1600000000.pb": FULL})))
    rejects = {r["file_name"]: (r["size"], r["reason"]) for r in feed.rejects_of(decoded).collect()}
    assert rejects == {
        "1600000060.pb": (len(FULL) - 5, "malformed"),
        "1600000120.pb": (0, ""),
        "1600000180.pb": (len(payloads["1600000180.pb"]), "malformed"),
        "1600000240.pb": (len(payloads["1600000240.pb"]), "malformed"),
    }
    rows = {(r["file_name"], r["entity_id"]): r for r in entity_view(feed.entities_of(decoded)).collect()}
    assert set(rows) == {("1600000000.pb", "e1"), ("1600000000.pb", "v1"), ("1600000300.pb", "e1")}
    e1 = rows[("1600000000.pb", "e1")]
    assert e1["snapshot_ts"] == 1600000000 and e1["feed_ts"] == 1600000095
    assert e1["is_deleted"] is None and e1["has_trip_update"] is True
    assert (e1["trip_id"], e1["route_id"], e1["direction_id"], e1["trip_schedule_relationship"]) == ("t1", "007", 1, "CANCELED")
    assert [tuple(u) for u in e1["updates"]] == [
        (3, "S1", 1600000030, None, None),
        (1, "S2", 1600000120, None, None),
        (2, "S3", None, None, "SKIPPED"),
        (4, None, 1600000050, None, None),
    ]
    v1 = rows[("1600000000.pb", "v1")]
    assert v1["has_trip_update"] is False and v1["updates"] == [] and v1["route_id"] is None


def test_decoded_snapshot_gives_nearest_waits(spark):
    decoded = feed.decode_files(_files(spark, {"1600000000.pb": FULL}))
    facts = waits.wait_facts(feed.entities_of(decoded)).collect()
    # Position 0 (S1) is skipped; S3 has no arrival; the absent stop id is the empty string.
    assert sorted(tuple(r) for r in facts) == [
        (1600000000, "", 7, 50, datetime.date(2020, 9, 13), 14),
        (1600000000, "S2", 7, 120, datetime.date(2020, 9, 13), 14),
    ]


def test_landed_csv_facts_round_trip(spark):
    root = tempfile.mkdtemp(prefix="landed-")
    layout = {
        "date=2020-09-13/hour=14/1600007200.csv": 'S1,10,30\n,10,45\n"S,2",20,18000\n',
        "date=2020-09-13/hour=07/1599980000.csv": "0123,7,61\n",
        "results/average_waiting_minutes/abc.csv": '"route_name","waiting_time"\n"64","1.0"\n',
    }
    for rel, text in layout.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write(text)
    got = sorted(tuple(r) for r in scanned_facts(read_landed_facts(spark, root)).collect())
    d = datetime.date(2020, 9, 13)
    assert got == sorted([
        ("S1", 10, 30, d, 14, 1600000000),
        ("", 10, 45, d, 14, 1600000000),
        ("S,2", 20, 18000, d, 14, 1600000000),
        ("0123", 7, 61, d, 7, 1599972800),
    ])


def test_landed_files_source_reads_binary_files(spark):
    root = tempfile.mkdtemp(prefix="feed-")
    with open(os.path.join(root, "1600000000.pb"), "wb") as fh:
        fh.write(FULL)
    with open(os.path.join(root, "notes.txt"), "w") as fh:
        fh.write("not a snapshot")
    files = feed.read_landed_files(spark, root)
    assert [r["file_name"] for r in files.collect()] == ["1600000000.pb"]
    assert feed.entities_of(feed.decode_files(files)).filter(F.col("entity_id") == "e1").count() == 1
