"""Polygons of any size, from a street block to a continent."""

from __future__ import annotations

from pyspark.sql import functions as F

from tramclock.operators import spatial, zones

SQUARES = {1: (11.0, 43.0, 0.001), 2: (11.0, 43.0, 0.07), 3: (5.0, 40.0, 14.0), 4: (-170.0, -80.0, 150.0), 5: (11.25, 43.75, 0.5)}


def areas(spark):
    rows = []
    for area, (x, y, side) in SQUARES.items():
        ring = [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]
        rows.append((area, "suburb", f"square {area}", ring))
    return spark.createDataFrame(rows, "area_id long, level string, name string, ring array<struct<lon double, lat double>>")


def test_any_polygon_has_few_cells(spark):
    cells = {r.area_id: r["count"] for r in spatial.polygon_cells(areas(spark)).groupBy("area_id").count().collect()}
    assert set(cells) == set(SQUARES) and max(cells.values()) <= (spatial.CELLS_ACROSS + 1) ** 2


def test_points_find_polygons_of_all_sizes(spark):
    points = [(i, -175 + i * 7919 % 3500 / 10, -85 + i * 104729 % 1700 / 10) for i in range(800)]
    points += [(900, 11.0005, 43.0005)] + [(1000 + i, 10.99 + i * 0.0007, 42.999 + i * 0.0009) for i in range(900)]
    found = spatial.containing_areas(spark.createDataFrame(points, "id long, x double, y double"), areas(spark))
    expected = {
        (i, area) for i, px, py in points for area, (x, y, side) in SQUARES.items() if x <= px < x + side and y <= py < y + side
    }
    assert {(r.id, r.area_id) for r in found.collect()} == expected and {a for _, a in expected} == set(SQUARES)


def test_no_polygons(spark):
    points = spark.createDataFrame([(1, 11.0, 43.0)], "id long, x double, y double")
    assert spatial.containing_areas(points, areas(spark).where(F.lit(False))).count() == 0


def test_zones_settle_in_few_passes(spark, monkeypatch):
    passes = []
    nearest = zones.nearest_zone
    monkeypatch.setattr(zones, "nearest_zone", lambda centres: passes.append(1) or nearest(centres))
    points = spark.range(3000).select(F.col("id").cast("string").alias("id"), F.rand(1).alias("x"), F.rand(2).alias("y")).localCheckpoint()
    places = {r["id"]: (r["x"], r["y"]) for r in points.collect()}
    members: dict[int, list] = {}
    for row in zones.kmeans_zones(points, 12).collect():
        members.setdefault(row["zone"], []).append(places[row["id"]])
    assert set(members) == set(range(12)) and sum(map(len, members.values())) == 3000
    means = {zone: (sum(x for x, _ in held) / len(held), sum(y for _, y in held) / len(held)) for zone, held in members.items()}
    for zone, held in members.items():
        for x, y in held:
            squares = {z: (x - mx) ** 2 + (y - my) ** 2 for z, (mx, my) in means.items()}
            assert squares[zone] <= min(squares.values()) * (1 + 1e-9)
    assert len(passes) <= 12
