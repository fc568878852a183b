"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramclock.llm.scratch import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``links`` (a, b: long).

    Alternates two steps until nothing changes: hang every node's larger neighbours on its smallest neighbour, then
    its smaller ones. Paths shorten by a constant factor each time, and no step gathers a node's neighbours. Each
    round is written to the shared folder, so a lost executor costs one round at most.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
        if state == before:
            return links.selectExpr("a AS node", "b AS component").union(links.selectExpr("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a")).toDF("node", "next")
        lowest = both.groupBy("node").agg(F.min("next").alias("low")).withColumn("low", F.least("low", "node"))
        larger = both.join(lowest, "node").where("next > node").selectExpr("next AS a", "low AS b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").selectExpr("b AS a", "low AS b").where("a != b").union(lowest)
        links = stored(smaller.distinct(), "links")
