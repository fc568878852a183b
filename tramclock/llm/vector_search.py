"""Exact top-k search by inner product with a pivot-distance index.

Lengthening every vector by one coordinate to the same norm turns the largest inner product into the smallest
distance. Vectors are keyed by their nearest pivot and the distance to it, and stored in that order as slabs:
annuli around the pivots. A query first searches its own slab. Its k-th score there bounds the distance of any
better vector, and by the triangle inequality only annuli within that bound of the query's own distance to the
pivot can hold one. The remaining annuli are never read, and the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tramclock.llm.scratch import stored
from tramclock.runtime import ship_package

PIVOTS = 64
#: Most vectors in one annulus.
SLAB = 4096
#: Room for rounding when distances are compared.
SLACK = 1e-6
NO_ID = np.iinfo(np.int64).max


def matrix(packed: bytes, dimensions: int) -> np.ndarray:
    """Rows of packed vectors of whole numbers, kept as floats: scores are exact while they stay below 2**53."""
    return np.frombuffer(packed, "<f8").reshape(-1, dimensions)


def pivot_distances(vectors: np.ndarray, heights: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of the lengthened vectors to all pivots, which carry their own height as last coordinate."""
    lengthened = np.hstack([vectors, heights[:, None]])
    squares = (lengthened**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * lengthened @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        bound = np.partition(scores, len(scores) - k)[len(scores) - k]
        kept = np.flatnonzero(scores >= bound)
        return kept[np.lexsort((ids[kept], -scores[kept]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The k rows with the highest inner product for each query row: query_id, rank, vec_id, score.

    ``vectors`` has ``vec_id`` and ``vector`` (array of integers). Null vectors, and those holding null, take no part.
    Shorter vectors count as padded with zeros. Every row but those with the query's own id is a candidate; ties go to the
    smaller id, null ids last. With fewer candidates than k, all are returned. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    clean = vectors.where("vector IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)")
    length2 = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    clean = clean.select("vec_id", "vector", is_query.alias("is_query"), length2.alias("length2"))
    dimensions, longest = clean.agg(F.max(F.size("vector")), F.max("length2")).first()
    if dimensions is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample = clean.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = np.array([[*r.vector, *[0] * (dimensions - len(r.vector)), math.sqrt(longest - r.length2)] for r in sample])

    def key_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("vector").to_pylist()
            ints = np.array([r + [0] * (dimensions - len(r)) for r in rows], "<f8").reshape(-1, dimensions)
            heights = np.sqrt(np.maximum(longest - batch.column("length2").to_numpy(), 0))
            distances = pivot_distances(ints, heights, pivots)
            nearest = distances.argmin(1)
            columns = [
                batch.column("vec_id"), batch.column("is_query"), pa.array(nearest.astype(np.int32)),
                pa.array(distances[np.arange(len(rows)), nearest]), pa.array([r.tobytes() for r in ints], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "is_query", "pivot", "distance", "packed"])

    def slab_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot = batch.column("pivot").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(pivot)) + 1), len(pivot)]
            for start, end in ((a, min(a + SLAB, b)) for first, b in zip(edges, edges[1:]) for a in range(first, b, SLAB)):
                part = batch.slice(start, end - start)
                ids = part.column("vec_id").fill_null(NO_ID).to_numpy()
                packed = b"".join(part.column("packed").to_pylist())
                asks = part.column("is_query").fill_null(False).to_numpy(zero_copy_only=False)
                distance = part.column("distance").to_numpy()
                yield pa.RecordBatch.from_pylist([{
                    "slab": f"{pivot[start]}:{distance[0]!r}:{ids[0]}", "pivot": int(pivot[start]), "nearest": distance[0],
                    "farthest": distance[-1], "ids": ids.astype("<i8").tobytes(), "packed": packed, "asks": asks.tobytes(),
                }], schema=slab_schema)

    slab_schema = pa.schema([
        ("slab", pa.string()), ("pivot", pa.int32()), ("nearest", pa.float64()), ("farthest", pa.float64()),
        ("ids", pa.binary()), ("packed", pa.binary()), ("asks", pa.binary()),
    ])
    keyed = clean.mapInArrow(key_batches, "vec_id long, is_query boolean, pivot int, distance double, packed binary")
    ordered = keyed.repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")
    slabs = stored(
        ordered.mapInArrow(
            slab_batches, "slab string, pivot int, nearest double, farthest double, ids binary, packed binary, asks binary"
        ),
        "vector-slabs",
    )

    def seed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search each slab for its own queries; give their bounds and the distances from each pivot to visit."""
        for batch in batches:
            for slab in batch.to_pylist():
                ids, asks = np.frombuffer(slab["ids"], "<i8"), np.frombuffer(slab["asks"], bool)
                if not asks.any():
                    continue
                data = matrix(slab["packed"], dimensions)
                queries, own = data[asks], ids[asks]
                scores = queries @ data.T
                scores[own[:, None] == ids] = -np.inf
                bounds = np.full(len(own), -np.inf)
                if len(ids) >= k:
                    bounds = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]
                reach = np.sqrt(np.maximum((queries**2).sum(1) + longest - 2 * bounds, 0)) * (1 + SLACK) + SLACK
                away = pivot_distances(queries, np.zeros(len(own)), pivots)
                visits = [
                    {"to_pivot": p, "low": float((away[:, p] - reach).min()), "high": float((away[:, p] + reach).max())}
                    for p in range(len(pivots))
                ]
                yield pa.RecordBatch.from_pylist([{
                    "block": slab["slab"], "own": own.tobytes(), "queries": queries.tobytes(),
                    "bounds": bounds.tobytes(), "visits": visits,
                }], schema=block_schema)

    visit = pa.struct([("to_pivot", pa.int32()), ("low", pa.float64()), ("high", pa.float64())])
    block_schema = pa.schema([
        ("block", pa.string()), ("own", pa.binary()), ("queries", pa.binary()), ("bounds", pa.binary()), ("visits", pa.list_(visit)),
    ])
    blocks = stored(
        slabs.mapInArrow(
            seed_batches,
            "block string, own binary, queries binary, bounds binary, visits array<struct<to_pivot int, low double, high double>>",
        ),
        "vector-queries",
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                ids, own = np.frombuffer(pair["ids"], "<i8"), np.frombuffer(pair["own"], "<i8")
                scores = matrix(pair["queries"], dimensions) @ matrix(pair["packed"], dimensions).T
                scores[own[:, None] == ids] = -np.inf
                found = []
                for query, row, bound in zip(own, scores, np.frombuffer(pair["bounds"])):
                    near = np.flatnonzero((row >= bound) & (row > -np.inf))
                    near = near[best(row[near], ids[near], k)]
                    found.append((np.full(len(near), query), ids[near], row[near].astype(np.int64)))
                columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

    annuli = slabs.select("slab", "pivot", "nearest", "farthest")
    visits = blocks.select("block", F.inline("visits"))
    near = (F.col("pivot") == F.col("to_pivot")) & (F.col("nearest") <= F.col("high")) & (F.col("farthest") >= F.col("low"))
    pairs = visits.join(annuli, near).select("block", "slab")
    searched = (
        pairs.join(blocks.drop("visits"), "block")
        .join(slabs.select("slab", "ids", "packed"), "slab")
        .mapInArrow(search_batches, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = searched.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.nullif("vec_id", F.lit(int(NO_ID))).alias("vec_id"), "score")
