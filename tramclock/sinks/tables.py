"""Table versions and catalog switching.

A job never overwrites a path it reads. A table replaced as a whole is written as a new version folder
and its catalog name (a view) is switched to it. A table updated part by part is a partitioned catalog
table: the touched partitions are written to a new folder, its manifest names that folder, and the catalog follows.
"""

from __future__ import annotations

import time
import uuid
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tramclock.sinks import manifest


def clustered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows gathered by the table's partition columns in writer tasks of an even size.

    Adaptive execution merges small partitions into one task and splits large ones, so a small batch writes few
    files and a partition with a large share of all rows is written by several tasks.
    """
    return df.hint("rebalance", *[F.col(c) for c in partition_by])


def version_path(root: str) -> str:
    """A new, unique version folder under a table root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{root.rstrip('/')}/v={stamp}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> str:
    """Write a DataFrame as a new version of a table; returns the version folder."""
    path = version_path(root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = clustered(df, partition_by).write.mode("errorifexists").partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def point_table(spark: SparkSession, table: str, path: str) -> None:
    """Point a catalog name at a complete table version, partitioned or not.

    The name is a view over the version folder; replacing the view is one catalog change, so readers
    move from the old version to the new one at once, and partitions are discovered from the folder.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(table)} AS SELECT * FROM parquet.`{path}`")


def _spec(partition: str) -> str:
    pairs = (part.split("=", 1) for part in partition.split("/"))
    return ", ".join(f"`{name}` = {value}" if value.isdigit() else f"`{name}` = '{value}'" for name, value in pairs)


def partition_path(partition_by: Sequence[str], values: Sequence[object]) -> str:
    return "/".join(f"{name}={value}" for name, value in zip(partition_by, values))


def create_partitioned(spark: SparkSession, table: str, schema, partition_by: Sequence[str], root: str) -> None:
    """Create a partitioned catalog table under ``root``, unless the table exists.

    A table that an earlier process left there is taken up with all its partitions.
    """
    if spark.catalog.tableExists(table):
        return
    data_cols = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name not in partition_by
    )
    by_name = {f.name: f for f in schema.fields}
    part_cols = ", ".join(f"`{c}` {by_name[c].dataType.simpleString()}" for c in partition_by)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(table)} ({data_cols}, {part_cols}) USING parquet "
        f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{root.rstrip('/')}/base'"
    )
    if manifest.last_change(spark, root.rstrip("/")):
        follow_manifest(spark, table, root)
    elif manifest.exists(spark, f"{root}/base"):
        spark.sql(f"ALTER TABLE {_quote(table)} RECOVER PARTITIONS")  # Rows appended in place, without a manifest.


def open_partitioned(spark: SparkSession, table: str, root: str) -> bool:
    """Make sure that the catalog has the table stored under ``root`` as it is now; false if nothing is stored there."""
    root = root.rstrip("/")
    last = manifest.last_change(spark, root)
    if not last:
        return spark.catalog.tableExists(table)
    if not spark.catalog.tableExists(table):
        description = manifest.changes(spark, root, last - 1)[0]
        create_partitioned(spark, table, StructType.fromJson(description["schema"]), description["partition_by"], root)
    follow_manifest(spark, table, root)
    return True


def follow_manifest(spark: SparkSession, table: str, root: str) -> None:
    """Point the catalog's partitions at the folders that the manifest names, from the change on that it last followed."""
    root = root.rstrip("/")
    last = manifest.last_change(spark, root)
    known = spark.sql(f"SHOW TBLPROPERTIES {_quote(table)}").where("key = 'manifest'").first()
    followed = int(known.value) if known else 0
    if followed == last:
        return
    changed = manifest.partitions(spark, root, followed)
    # A live batch touches few dates, so only their partitions are listed.
    leading = {partition.split("/")[0] for partition in changed}
    parts = [f" PARTITION ({_spec(first)})" for first in leading] if len(leading) <= 20 else [""]
    existing = {row[0] for part in parts for row in spark.sql(f"SHOW PARTITIONS {_quote(table)}{part}").collect()} if followed else set()
    added = []
    for partition, folder in changed.items():
        if partition in existing:
            spark.sql(f"ALTER TABLE {_quote(table)} PARTITION ({_spec(partition)}) SET LOCATION '{root}/{folder}'")
        else:
            added.append(f"PARTITION ({_spec(partition)}) LOCATION '{root}/{folder}'")
    for i in range(0, len(added), 500):
        spark.sql(f"ALTER TABLE {_quote(table)} ADD IF NOT EXISTS " + " ".join(added[i : i + 500]))
    spark.sql(f"ALTER TABLE {_quote(table)} SET TBLPROPERTIES ('manifest' = '{last}')")
    spark.catalog.refreshTable(table)


def register_folders(spark: SparkSession, table: str, root: str, schema, partition_by: Sequence[str]) -> None:
    """Register the partition folders that lie complete under ``root`` with the catalog; repeated, it adds only new ones."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(table)} ({columns}) USING parquet PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{root}'"
    )
    spark.sql(f"ALTER TABLE {_quote(table)} RECOVER PARTITIONS")


def replace_partitions(
    spark: SparkSession,
    table: str,
    root: str,
    df: DataFrame,
    partition_by: Sequence[str],
    values: list[tuple] | None = None,
    **notes: object,
) -> list[tuple]:
    """Replace the partitions of a catalog table that ``df`` holds, and only those.

    The rows are written to a new version folder. The manifest under ``root`` then moves all touched partitions there in
    one change, which keeps ``notes``, and the catalog follows it. The old folders are never overwritten, so a job may read
    a partition and replace it in one step. ``values`` are the partition values ``df`` holds, when the caller knows them (for
    example the hours a batch touched); otherwise they are read back from the written folder. Returns the values replaced.
    """
    root = root.rstrip("/")
    path = version_path(root)
    clustered(df, partition_by).write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    if values is None:
        values = [tuple(r) for r in spark.read.parquet(path).select(*partition_by).distinct().collect()]
    create_partitioned(spark, table, df.schema, partition_by, root)
    version = path.rsplit("/", 1)[-1]
    replaced = {name: f"{version}/{name}" for name in (partition_path(partition_by, v) for v in values)}
    manifest.record(spark, root, replaced, schema=df.schema.jsonValue(), partition_by=list(partition_by), **notes)
    follow_manifest(spark, table, root)
    return values


def compact_partitions(
    spark: SparkSession, table: str, root: str, partition_by: Sequence[str], max_files: int = 1
) -> list[tuple]:
    """Rewrite the partitions of a catalog table that hold more than ``max_files`` files (left by many
    small batches) as new folders with few files each; returns the partitions rewritten. Readers
    switch partition by partition, as for any replacement."""
    current = spark.table(table)
    folders = Counter(tuple(file.split("/")[-1 - len(partition_by) : -1]) for file in current.inputFiles())
    crowded = [tuple(part.split("=", 1)[1] for part in parts) for parts, files in folders.items() if files > max_files]
    if crowded:
        replace_partitions(
            spark, table, root, current.filter(partition_filter(partition_by, crowded)), partition_by, values=crowded
        )
    return crowded


def partition_filter(partition_by: Sequence[str], values: Iterable[tuple]):
    """A filter selecting the given partition values, for partition pruning on a catalog table.

    The partition values are compared as one text key with ``isin``, a single predicate however many
    partitions a batch touches.
    """
    keys = sorted({"/".join(str(v) for v in vals) for vals in values})
    if not keys:
        return F.lit(False)
    key = F.concat_ws("/", *[F.col(c).cast("string") for c in partition_by])
    return key.isin(keys)
