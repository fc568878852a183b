"""Members of static GTFS timetable archives (zip files), read by header name.

Spark has no zip source, so each archive is read with the ``binaryFile`` source and unpacked inside
``mapInArrow``, one task per batch of archives; the member is parsed as real CSV (quoted commas,
quotes, byte-order mark), and every row is tagged with its archive and its line number (header 0).
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tramclock import schemas
from tramclock.runtime import ship_package

ROWS_PER_BATCH = 10_000


def _text(archive: zipfile.ZipFile, name: str) -> io.TextIOWrapper:
    return io.TextIOWrapper(archive.open(name), encoding="utf-8-sig", newline="")


def _readable(content: bytes, member: str) -> tuple[str, str | None]:
    """The member's full name, and why it can't be read (null if it can). Reads it to the end, piece by piece."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            names = {n.rsplit("/", 1)[-1]: n for n in archive.namelist()}
            if member not in names:
                return "", "no such member"
            with _text(archive, names[member]) as text:
                while text.read(1 << 20):
                    pass
            return names[member], None
    except UnicodeDecodeError:
        return "", "not UTF-8"
    except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError):
        return "", "unreadable archive"


def _member_batches(archive: str, content: bytes, member: str, columns: list[str]) -> Iterator[list[dict]]:
    """The member's rows, at most ROWS_PER_BATCH at a time; none if it can't be read to its end."""
    name, reason = _readable(content, member)
    if reason:
        return
    with zipfile.ZipFile(io.BytesIO(content)) as opened, _text(opened, name) as text:
        reader = csv.reader(text)
        position = {field.strip(): i for i, field in enumerate(next(reader, []))}
        places = [(c, position.get(c, sys.maxsize)) for c in columns]
        rows = []
        for line_no, fields in enumerate(reader, start=1):
            if fields:
                row = {c: fields[i] if i < len(fields) else None for c, i in places}
                rows.append(row | {"archive": archive, "line_no": line_no})
            if len(rows) == ROWS_PER_BATCH:
                yield rows
                rows = []
        yield rows


def read_archive_member(
    spark: SparkSession, path: str, member: str, columns: StructType, glob: str = "*.zip"
) -> DataFrame:
    """Rows of one member (``stops.txt``, ``routes.txt``) of every archive under ``path``."""
    out_schema = StructType(
        [StructField("archive", StringType()), StructField("line_no", IntegerType())]
        + [StructField(f.name, StringType()) for f in columns.fields]
    )
    names = columns.fieldNames()
    arrow_schema = to_arrow_schema(out_schema)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            archives, contents = batch.column("archive"), batch.column("content")
            for i in range(batch.num_rows):
                for rows in _member_batches(archives[i].as_py(), contents[i].as_py() or b"", member, names):
                    yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    return _archives(spark, path, glob).mapInArrow(unpack, out_schema)


def read_archive_rejects(spark: SparkSession, path: str, member: str, glob: str = "*.zip") -> DataFrame:
    """Archives under ``path`` that give no rows of a member, with the reason: (archive, member, reason)."""

    def reasons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column("archive").to_pylist(), batch.column("content")):
                if reason := _readable(content.as_py() or b"", member)[1]:
                    yield pa.RecordBatch.from_pydict({"archive": [archive], "member": [member], "reason": [reason]})

    return _archives(spark, path, glob).mapInArrow(reasons, "archive string, member string, reason string")


def _archives(spark: SparkSession, path: str, glob: str) -> DataFrame:
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("archive"), "content")


def read_static_stops(spark: SparkSession, path: str) -> DataFrame:
    """``stops.txt`` of every archive: the ``static_stops`` table."""
    return read_archive_member(spark, path, "stops.txt", schemas.GTFS_STOPS_TXT)


def read_static_routes(spark: SparkSession, path: str) -> DataFrame:
    """``routes.txt`` of every archive: the ``static_routes`` table."""
    return read_archive_member(spark, path, "routes.txt", schemas.GTFS_ROUTES_TXT)
