"""Point-in-polygon assignment of stops to area polygons.

Spark has no containment join, so the join is built from an equi-join and a filter: each polygon's
bounding box is cut into grid cells, larger ones for larger polygons, a point joins the polygons listing one of the cells
it lies in, then their rings, and a ray-crossing
count over the polygon's edges keeps the polygons that contain it. Edges are half-open, so a point on
an edge shared by two tiles lies in exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tramclock.operators.dimensions import NOT_FOUND, clean_static_stops, first_line_per, latest_archive

# Smallest grid cell in degrees. Each further size is twice as wide.
CELL_DEG = 0.005
# A polygon takes the smallest cells of which its bounding box is at most this many wide and high.
CELLS_ACROSS = 16


def _cell(v: Column, cell: float, size: Column) -> Column:
    return F.floor(v / (F.lit(cell) * F.pow(F.lit(2.0), size))).cast("bigint")


def polygon_cells(areas: DataFrame, cell: float = CELL_DEG) -> DataFrame:
    """One narrow row per (polygon, grid cell) its bounding box touches, with the cell's size: few hundred for any polygon."""
    lons = F.transform("ring", lambda p: p["lon"])
    lats = F.transform("ring", lambda p: p["lat"])
    across = F.greatest(F.array_max(lons) - F.array_min(lons), F.array_max(lats) - F.array_min(lats)) / (cell * CELLS_ACROSS)
    size = F.ceil(F.log2(F.greatest(across, F.lit(1.0)))).cast("int")
    boxed = areas.select("area_id", "ring", size.alias("size")).select(
        "area_id", "size",
        *(_cell(edge(lons), cell, F.col("size")).alias(name) for name, edge in (("x0", F.array_min), ("x1", F.array_max))),
        *(_cell(edge(lats), cell, F.col("size")).alias(name) for name, edge in (("y0", F.array_min), ("y1", F.array_max))),
    )
    return (
        boxed.withColumn("cx", F.explode(F.sequence("x0", "x1")))
        .withColumn("cy", F.explode(F.sequence("y0", "y1")))
        .select("area_id", "size", "cx", "cy")
    )


def polygon_edges(areas: DataFrame) -> DataFrame:
    """One row per polygon with its edges."""
    edges = F.transform(
        F.sequence(F.lit(1), F.size("ring") - 1),
        lambda i: F.struct(
            F.element_at("ring", i)["lon"].alias("ax"), F.element_at("ring", i)["lat"].alias("ay"),
            F.element_at("ring", i + 1)["lon"].alias("bx"), F.element_at("ring", i + 1)["lat"].alias("by"),
        ),
    )
    return areas.select("area_id", "level", "name", edges.alias("edges"))


def inside(x: Column, y: Column, edges: Column) -> Column:
    """True when (x, y) lies inside the ring: an odd number of edges cross the ray to its right."""
    crossings = F.aggregate(
        edges,
        F.lit(0),
        lambda acc, e: acc + F.when(
            ((e["ay"] > y) != (e["by"] > y))
            & (x < e["ax"] + (y - e["ay"]) * (e["bx"] - e["ax"]) / (e["by"] - e["ay"])),
            1,
        ).otherwise(0),
    )
    return F.pmod(crossings, F.lit(2)) == 1


def containing_areas(points: DataFrame, areas: DataFrame, cell: float = CELL_DEG) -> DataFrame:
    """(point id, area) pairs where the area's polygon contains the point; points have id, x, y."""
    cells = polygon_cells(areas, cell)
    sizes = cells.select(F.collect_set("size")).scalar()  # A dozen at most: the widest cells span the globe.
    keyed = points.withColumn("size", F.explode(sizes))
    keyed = keyed.withColumns({"cx": _cell(F.col("x"), cell, F.col("size")), "cy": _cell(F.col("y"), cell, F.col("size"))})
    candidates = keyed.join(cells, ["size", "cx", "cy"]).join(polygon_edges(areas), "area_id")
    return candidates.filter(inside(F.col("x"), F.col("y"), F.col("edges"))).select(
        "id", "area_id", "level", "name"
    )


def latest_stop_points(static_stops: DataFrame) -> DataFrame:
    """Distinct stops of the latest archive (lowest line) with parseable coordinates, as (id, x, y)."""
    stops = first_line_per(clean_static_stops(latest_archive(static_stops)), "stop_id")
    return stops.filter(F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull()).select(
        F.col("stop_id").alias("id"), F.col("stop_lon").alias("x"), F.col("stop_lat").alias("y")
    )


def stop_area_assignment(static_stops: DataFrame, areas: DataFrame) -> DataFrame:
    """Each stop's containing suburb and neighbourhood (lowest area_id of each level) and its label."""
    points = latest_stop_points(static_stops)
    hits = containing_areas(points, areas)
    best = hits.groupBy("id").agg(
        F.min(F.when(F.col("level") == "suburb", F.struct("area_id", "name"))).alias("s"),
        F.min(F.when(F.col("level") == "neighbourhood", F.struct("area_id", "name"))).alias("n"),
    )
    return points.select("id").join(best, "id", "left").select(
        F.col("id").alias("stop_id"),
        F.col("s.area_id").alias("suburb_id"),
        F.col("n.area_id").alias("neighbourhood_id"),
        F.coalesce(F.col("s.name"), F.col("n.name"), F.lit(NOT_FOUND)).alias("location"),
    )


def area_label_agreement(polygon_labels: DataFrame, geocoder_labels: DataFrame) -> DataFrame:
    """Per polygon label: its stops, how many the geocoder labels the same, and that share."""
    joined = polygon_labels.join(geocoder_labels, "stop_id", "left")
    return joined.groupBy("location").agg(
        F.count(F.lit(1)).alias("stops"),
        F.count(F.when(F.col("geo_label") == F.col("location"), 1)).alias("agree"),
    ).withColumn("share", F.col("agree") / F.col("stops"))
