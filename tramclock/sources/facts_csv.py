"""Landed wait facts as headerless CSV under ``date=YYYY-MM-DD/hour=HH`` folders.

This is the layout older writers used: one file per snapshot, named by the shifted snapshot time.
Only the ``date=*/hour=*`` folders are read, so other folders under the same root (staged results,
for example) are never taken for facts. Zero-padded hour folders read as integers, and an empty stop
id reads as null, as the fact scan expects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tramclock import schemas

_WITH_PARTITIONS = StructType(
    list(schemas.FACT_CSV.fields) + [schemas.LANDED_FACTS["date"], schemas.LANDED_FACTS["hour"]]
)


def read_landed_facts(spark: SparkSession, root: str) -> DataFrame:
    """Landed fact rows with their folder date and hour and the name of their file."""
    root = root.rstrip("/")
    raw = (
        spark.read.schema(_WITH_PARTITIONS)
        .option("basePath", root)
        .option("header", False)
        .option("mode", "PERMISSIVE")
        .csv(f"{root}/date=*/hour=*/*.csv")
    )
    return raw.select(
        "stop_id", "route_id", "waiting_time", "date", "hour", F.col("_metadata.file_name").alias("file_name")
    )
