"""Exchange files of the dimensions: headerless CSV with fixed column order and explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tramclock import schemas


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).option("header", False).option("escape", '"').csv(path)


def read_locations_csv(spark: SparkSession, path: str) -> DataFrame:
    """The stop dimension: stop_id, stop_name, lat, lon, location."""
    return _read(spark, path, schemas.LOCATIONS)


def read_routes_csv(spark: SparkSession, path: str) -> DataFrame:
    """The route dimension: route_id, route_name."""
    return _read(spark, path, schemas.ROUTES)


def read_geocoded_stops_csv(spark: SparkSession, path: str) -> DataFrame:
    """The seven-column geocoded stop file; coordinates stay text."""
    return _read(spark, path, schemas.GEOCODED_STOPS)
