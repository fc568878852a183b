"""Landed GTFS-Realtime snapshot files to feed entities.

A snapshot file cannot be split, so decoding runs once per file inside ``mapInArrow``: Spark spreads
files over tasks, and each Python worker parses its batch of payloads with the message classes of
``gtfs_rt_schema``. Everything downstream is built-in Spark.

The decoder emits one row per entity of each complete FeedMessage, and one reject row per file that
is empty, truncated, missing a required field or not a feed at all. Absent fields are null, never the
protobuf defaults.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BooleanType, DataType, LongType, StringType, StructField, StructType

from tramclock import schemas
from tramclock.runtime import ship_package
from tramclock.functions import file_stem_epoch


def _decoded(trip_update: StructType) -> StructType:
    """Decoder output: the entity columns (landed time as epoch microseconds) and the reject columns."""
    return StructType(
        [
            StructField("file_name", StringType()),
            StructField("landed_us", LongType()),
            StructField("feed_ts", LongType()),
            StructField("entity_id", StringType()),
            StructField("is_deleted", BooleanType()),
            StructField("trip_update", trip_update),
            StructField("vehicle_position", schemas.VEHICLE_POSITION),
            StructField("payload_size", LongType()),
            StructField("reject_reason", StringType()),
        ]
    )


_INT64_MAX = (1 << 63) - 1


def _opt(msg, field: str):
    return getattr(msg, field) if msg.HasField(field) else None


def _u64(msg, field: str):
    v = _opt(msg, field)
    return v if v is None or v <= _INT64_MAX else None


def _reader(wanted: StructType, message) -> Callable[[object], dict]:
    """Reads just the ``wanted`` fields of a message, given its descriptor, whatever else the message holds."""
    from tramclock.sources.gtfs_rt_schema import enum_name

    def reader_of(name: str, kind: DataType) -> Callable[[object], object]:
        field = message.fields_by_name[name]
        if isinstance(kind, ArrayType):
            each = _reader(kind.elementType, field.message_type)
            return lambda msg: [each(part) for part in getattr(msg, name)]
        if isinstance(kind, StructType):
            inner = _reader(kind, field.message_type)
            return lambda msg: inner(getattr(msg, name)) if msg.HasField(name) else None
        if field.enum_type:
            return lambda msg: enum_name(field.enum_type.name, _opt(msg, name))
        return lambda msg: _u64(msg, name) if field.type == field.TYPE_UINT64 else _opt(msg, name)

    readers = [(f.name, reader_of(f.name, f.dataType)) for f in wanted.fields]
    return lambda msg: {name: read(msg) for name, read in readers}


def _vehicle(vp) -> dict:
    pos = vp.position if vp.HasField("position") else None
    return {
        "vehicle_id": _opt(vp.vehicle, "id") if vp.HasField("vehicle") else None,
        "latitude": float(pos.latitude) if pos is not None else None,
        "longitude": float(pos.longitude) if pos is not None else None,
        "timestamp": _u64(vp, "timestamp"),
    }


def decode_payload(
    file_name: str, landed_us: int | None, payload: bytes | None, trip_update: Callable[[object], dict], vehicles: bool = True
) -> list[dict]:
    """Rows of one landed file: its entities, or a single reject row. ``trip_update`` reads a trip update's fields."""
    from google.protobuf.message import DecodeError

    from tramclock.sources.gtfs_rt_schema import message_classes

    data = payload or b""
    feed = message_classes()["FeedMessage"]()
    reason = None
    if not data:
        reason = ""
    else:
        try:
            feed.ParseFromString(data)
            if not feed.IsInitialized():
                reason = "malformed"
        except DecodeError:
            reason = "malformed"
        except Exception:
            # Any other failure to read the bytes as a feed is a reject too: one bad file must never
            # fail the files around it.
            reason = "malformed"
    base = {"file_name": file_name, "landed_us": landed_us, "payload_size": len(data)}
    if reason is not None:
        return [dict(base, reject_reason=reason)]
    feed_ts = _u64(feed.header, "timestamp")
    return [
        dict(
            base,
            feed_ts=feed_ts,
            entity_id=e.id,
            is_deleted=_opt(e, "is_deleted"),
            trip_update=trip_update(e.trip_update) if e.HasField("trip_update") else None,
            vehicle_position=_vehicle(e.vehicle) if vehicles and e.HasField("vehicle") else None,
        )
        for e in feed.entity
    ]


# Decoded rows are handed back to Spark in batches of about this many entities, so a task holds one
# bounded batch of Python rows at a time, however many files its input partition carries.
_ROWS_PER_BATCH = 5000


def decode_files(files: DataFrame, trip_update: StructType = schemas.TRIP_UPDATE, vehicles: bool = True) -> DataFrame:
    """Decode landed files (file_name, landed_ts, payload) into entity rows and reject rows.

    Returns the decoder output with ``snapshot_ts`` taken from the file name (never the header clock)
    and ``reject_reason`` null on entity rows. ``trip_update`` names the fields of trip updates to build, by
    default all; without ``vehicles`` vehicle positions stay null.
    """
    ship_package(files.sparkSession)
    out_schema = _decoded(trip_update)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tramclock.sources.gtfs_rt_schema import message_classes

        schema = to_arrow_schema(out_schema)
        reader = _reader(trip_update, message_classes()["TripUpdate"].DESCRIPTOR)
        rows: list[dict] = []
        for batch in batches:
            names, landed, payloads = batch.column("file_name"), batch.column("landed_us"), batch.column("payload")
            for i in range(batch.num_rows):
                rows.extend(decode_payload(names[i].as_py(), landed[i].as_py(), payloads[i].as_py(), reader, vehicles))
                if len(rows) >= _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    decoded = files.select("file_name", F.unix_micros("landed_ts").alias("landed_us"), "payload").mapInArrow(decode_batches, out_schema)
    return decoded.withColumn("snapshot_ts", file_stem_epoch(F.col("file_name"))).withColumn(
        "landed_ts", F.timestamp_micros("landed_us")
    )


def entities_of(decoded: DataFrame) -> DataFrame:
    """Entity rows of the decoder output in the decoded-entity form (``schemas.FEED_ENTITIES``)."""
    return decoded.filter(F.col("reject_reason").isNull()).select(*schemas.FEED_ENTITIES.fieldNames())


def rejects_of(decoded: DataFrame) -> DataFrame:
    """One row per rejected file name: earliest landing, payload size and reason ('' when empty)."""
    return (
        decoded.filter(F.col("reject_reason").isNotNull())
        .groupBy("file_name")
        .agg(F.min(F.struct("landed_ts", "payload_size", "reject_reason")).alias("r"))
        .select(
            "file_name",
            F.col("r.landed_ts").alias("landed_ts"),
            F.col("r.payload_size").alias("size"),
            F.col("r.reject_reason").alias("reason"),
        )
    )


def read_landed_files(spark: SparkSession, path: str, glob: str = "*.pb") -> DataFrame:
    """Landed snapshot files as (file_name, landed_ts, payload), read as binary files.

    The file's modification time stands for its landing time.
    """
    raw = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    return raw.select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("modificationTime").alias("landed_ts"),
        F.col("content").alias("payload"),
    )
