"""Compact stop zones by k-means on stop coordinates.

Spark ML's k-means (k-means|| initialisation) gives the starting centres; Lloyd steps then run until the result is a
fixed point: every stop is nearest to the mean of its own zone, and no zone is empty. Reaching one can take hundreds of
steps that move a few stops each. Most stops lie so far inside their zone that they cannot leave it while the centres move
only a little. So one pass over all stops sums those up by zone, and the steps that follow recompute only the stops near a
border, until a centre has moved too far and the next pass begins. Zone sums and a bounded number of border stops are all
that reaches the driver; the centres go to the tasks with the function that compares them, so assignment needs no join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tramclock.runtime import new_run_dir, ship_package

#: Stops near a border that are recomputed between two passes: at most so many, and at most this share of all.
BORDER_STOPS = 20_000
BORDER_SHARE = 0.1
#: Relative difference of squared distances up to which a stop keeps its zone, and the square that counts as no distance.
TIE = 1e-10
NOWHERE = 1e-20


def _squares(x: np.ndarray, y: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every place to every centre."""
    return (x[:, None] - centres[:, 0]) ** 2 + (y[:, None] - centres[:, 1]) ** 2


def _leaves(squares: np.ndarray, zone: np.ndarray) -> np.ndarray:
    """Whether another centre is nearer than that of the own zone."""
    own = squares[np.arange(len(zone)), zone]
    return (own > NOWHERE) & (own > squares.min(axis=1) * (1 + TIE))


def nearest_zone(centres: np.ndarray) -> Column:
    """The nearest centre of a place (x, y): its index ``zone`` (the lowest on ties), the squared distance ``d``, and ``slack``.

    A place keeps its zone while no centre moves by 2 ** (slack / 4), half of what the second nearest centre is farther away.
    """

    def find(x: pa.Array, y: pa.Array) -> pa.Array:
        squares = _squares(x.to_numpy(zero_copy_only=False), y.to_numpy(zero_copy_only=False), centres)
        first, second = np.partition(np.column_stack([squares, np.full(len(squares), np.inf)]), 1, axis=1)[:, :2].T
        slack = np.floor(4 * np.log2(np.clip((np.sqrt(second) - np.sqrt(first)) / 2, 1e-30, 1e30)))
        found = (squares.argmin(axis=1).astype(np.int32), first, slack.astype(np.int32))
        return pa.StructArray.from_arrays([pa.array(c) for c in found], names=["zone", "d", "slack"])

    return F.arrow_udf(find, "zone int, d double, slack int")("x", "y")


def leaves_zone(centres: np.ndarray) -> Column:
    """Whether a place (x, y, zone) is nearer to another centre than to that of its zone."""

    def find(x: pa.Array, y: pa.Array, zone: pa.Array) -> pa.Array:
        places = (c.to_numpy(zero_copy_only=False) for c in (x, y))
        return pa.array(_leaves(_squares(*places, centres), zone.to_numpy(zero_copy_only=False)))

    return F.arrow_udf(find, "boolean")("x", "y", "zone")


def _initial_centres(points: DataFrame, k: int, seed: int) -> np.ndarray:
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vectors = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=20, tol=1e-6).fit(vectors)
    return np.array(model.clusterCenters())


def _by_zone(zone: np.ndarray, sums: np.ndarray, k: int) -> np.ndarray:
    return np.stack([np.bincount(zone, column, k) for column in sums.T], axis=1)


def _settled(centres: np.ndarray, inside: np.ndarray, border: np.ndarray, reach: float) -> np.ndarray:
    """Lloyd steps that recompute only ``border`` stops (x, y, zone), until none changes zone or a centre moved by ``reach``.

    ``inside`` holds the sums of x and y and the number of the other stops of each zone.
    """
    start, places, zone = centres, border[:, :2], border[:, 2].astype(int)
    counted = np.column_stack([places, np.ones(len(places))])
    while True:
        whole = inside + _by_zone(zone, counted, len(inside))
        if not whole[:, 2].all():
            break
        centres = whole[:, :2] / whole[:, 2:]
        if np.hypot(*(centres - start).T).max() >= reach:
            break
        squares = _squares(*places.T, centres)
        moves = _leaves(squares, zone)
        if not moves.any():
            break
        zone = np.where(moves, squares.argmin(axis=1), zone)
    return centres


def kmeans_zones(points: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    """Assign points (id, x, y) to k zones at a k-means fixed point; returns (id, zone).

    With fewer than k distinct coordinates each gets a zone, and points that share one fill the zones left over.
    """
    ship_package(points.sparkSession)
    # Read back from a file, so that the many short jobs do not each plan the query behind the points again.
    path = new_run_dir(points.sparkSession, "zone-points")
    points.select("id", "x", "y").write.parquet(path)
    points = points.sparkSession.read.schema(points.select("id", "x", "y").schema).parquet(path).persist()
    try:
        spots = points.groupBy("x", "y").agg(F.min("id").alias("first")).limit(k).collect()
        if len(spots) < k:
            firsts = [r["first"] for r in spots]
            more = points.where(~F.col("id").isin(firsts)).orderBy("id").limit(k - len(spots)).collect()
            alone = {r["id"]: len(spots) + i for i, r in enumerate(more)}
            placed = [(r["id"], alone[r["id"]]) for r in more]
            own = points.sparkSession.createDataFrame(placed, "id string, own int")
            shared = nearest_zone(np.array([(r["x"], r["y"]) for r in spots]))["zone"] if spots else F.lit(0)
            return points.join(F.broadcast(own), "id", "left").select("id", F.coalesce("own", shared).cast("int").alias("zone"))
        centres = _initial_centres(points, k, seed)
        while True:
            placed = points.select("x", "y", nearest_zone(centres).alias("near")).select("x", "y", "near.*")
            sums = placed.groupBy("zone", "slack").agg(F.sum("x"), F.sum("y"), F.count("*")).toPandas().to_numpy(float)
            zone, slack, sums = sums[:, 0].astype(int), sums[:, 1], sums[:, 2:]
            whole = _by_zone(zone, sums, k)
            empty = np.flatnonzero(whole[:, 2] == 0)
            if len(empty):
                # Empty zones restart at the stops farthest from their own centres.
                far = placed.groupBy("x", "y").agg(F.max("d").alias("d")).orderBy(F.desc("d"), "x", "y").limit(len(empty))
                centres = np.resize(centres, (k, 2))
                centres[empty] = [(r["x"], r["y"]) for r in far.collect()]
                continue
            means = whole[:, :2] / whole[:, 2:]
            if placed.where(leaves_zone(means)).isEmpty():
                return points.select("id", nearest_zone(centres)["zone"].alias("zone"))
            sizes, order = np.unique(slack, return_inverse=True)
            held = np.cumsum(np.bincount(order, sums[:, 2]))
            least = sizes[np.searchsorted(held, min(BORDER_STOPS, BORDER_SHARE * held[-1]), "right")]
            border = placed.where(F.col("slack") < int(least)).select("x", "y", "zone").toPandas().to_numpy(float)
            centres = _settled(centres, _by_zone(zone[slack >= least], sums[slack >= least], k), border, 2 ** (least / 4))
    finally:
        points.unpersist()
