"""Mix overlapping sources to target weights by min-cost flow.

Documents are aggregated by membership pattern, the set of sources they belong to. A flow network routes
each pattern's words to the quotas of its sources. Repeating a pattern costs more with every further pass,
so no text is repeated while fresh text can fill the quota. A seeded choice of documents then realises the
flow: whole passes over a pattern first, then part of its documents in hash order.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

MAX_PASSES = 3
#: Hash ranges per pattern; a partial pass takes whole ranges, then single documents to close the gap.
RANGES = 1024
#: Documents per power of two of size and pattern that may close the gap.
SPARE = 6


def quotas(sizes: dict[str | None, int], weights: tuple[float, ...] = (5, 2, 1), most: int = MAX_PASSES) -> dict[str | None, float]:
    """Share all words among the sources by weight, the weights repeating over the sources in name order, null last.

    No quota exceeds ``most`` times its source; what that cuts off is shared again among the others by weight.
    """
    names = sorted(sizes, key=lambda n: (n is None, n or ""))
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    found: dict[str | None, float] = {}
    left = float(sum(sizes.values()))
    while free := [n for n in names if n not in found]:
        unit = left / sum(weight[n] for n in free)
        full = [n for n in free if weight[n] * unit > most * sizes[n]]
        if not full:
            return found | {n: weight[n] * unit for n in free}
        for n in full:
            found[n] = float(most * sizes[n])
            left -= found[n]
    return found


def min_cost_flow(patterns: dict[str, tuple[int, list]], targets: dict, most: int = MAX_PASSES) -> dict[str, int]:
    """Words to take from each pattern, given its size and sources, so that quotas fill at the least repetition.

    Successive cheapest paths: pass number n over a pattern costs n for each word, so cost is convex.
    """
    edges: list[list] = []
    leaving: dict[object, list[int]] = {}

    def connect(a: object, b: object, room: int, cost: int) -> None:
        for start, end, capacity, price in ((a, b, room, cost), (b, a, 0, -cost)):
            leaving.setdefault(start, []).append(len(edges))
            edges.append([end, capacity, price])

    for name, (size, sources) in patterns.items():
        for n in range(most):
            connect("start", ("pattern", name), size, n)
        for source in sources:
            connect(("pattern", name), ("source", source), most * size, 0)
    for source, target in targets.items():
        connect(("source", source), "end", round(target), 0)
    while True:
        cost, through, queue = {"start": 0}, {}, deque(["start"])
        while queue:
            node = queue.popleft()
            for e in leaving.get(node, []):
                end, room, price = edges[e]
                if room > 0 and cost[node] + price < cost.get(end, float("inf")):
                    cost[end], through[end] = cost[node] + price, e
                    queue.append(end)
        if "end" not in through:
            break
        path, node = [], "end"
        while node != "start":
            path.append(through[node])
            node = edges[through[node] ^ 1][0]
        room = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= room
            edges[e ^ 1][1] += room
    taken = dict.fromkeys(patterns, 0)
    for e in leaving.get("start", []):
        if e % 2 == 0:
            taken[edges[e][0][1]] += edges[e ^ 1][1]
    return taken


def fill_gap(gap: int, spare: list[tuple[int, int]]) -> list[int]:
    """Documents (size, doc_id) whose sizes add up close to ``gap``: the largest that fit, then perhaps one above."""
    chosen, rest = [], []
    for size, doc in sorted(spare, key=lambda x: -x[0]):
        if size <= gap:
            chosen.append(doc)
            gap -= size
        else:
            rest.append((size, doc))
    nearest = min(rest, default=None)
    return [*chosen, nearest[1]] if nearest and nearest[0] - gap < gap else chosen


def mixed_copies(documents: DataFrame, sources: Column, size: Column, weights: tuple[float, ...] = (5, 2, 1), seed: int = 17) -> tuple[DataFrame, dict, dict]:
    """How often the mix takes each document: ``doc_id``, ``size``, ``pattern`` and ``copies`` (0 to 3).

    ``sources`` is an array of the names a document belongs to; a null name is a source of its own. Also returns the
    sources' sizes and quotas. Every row is placed, documents without words or size with no copies, and equal seeds give
    equal mixes. The driver sees one row per pattern and hash range, never documents beyond a few spare ones.
    """
    spark = documents.sparkSession
    members = F.sort_array(F.array_distinct(sources))
    rows = documents.select("doc_id", F.coalesce(size, F.lit(0)).cast("long").alias("size"), members.alias("members"), F.to_json(members).alias("pattern"))
    rows = rows.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id")).withColumn("range", F.pmod("draw", F.lit(RANGES)).cast("int"))
    by_range = rows.groupBy("pattern", "range").agg(F.sum("size").alias("size"), F.first("members").alias("members"))
    patterns: dict[str, tuple[int, list]] = {}
    ranges: dict[str, list[tuple[int, int]]] = {}
    sizes: dict[str | None, int] = {}
    for r in by_range.collect():
        patterns[r.pattern] = (patterns.get(r.pattern, (0,))[0] + r.size, r.members)
        ranges.setdefault(r.pattern, []).append((r.range, r.size))
        for source in r.members:
            sizes[source] = sizes.get(source, 0) + r.size
    targets = quotas(sizes, weights)
    taken = min_cost_flow(patterns, targets)
    plan, gaps = [], {}
    for pattern, words in taken.items():
        whole = patterns[pattern][0]
        passes, gap = divmod(words, whole) if whole else (0, 0)
        cut = 0
        for at, filled in sorted(ranges[pattern]):
            if filled > gap:
                break
            cut, gap = at + 1, gap - filled
        plan.append((pattern, passes, cut))
        gaps[pattern] = gap if words % (whole or 1) else 0
    planned = rows.join(F.broadcast(spark.createDataFrame(plan, "pattern string, passes int, cut int")), "pattern")
    order = Window.partitionBy("pattern", F.floor(F.log2("size"))).orderBy("draw", "doc_id")
    spare = planned.where("range >= cut AND size > 0").withColumn("place", F.row_number().over(order)).where(F.col("place") <= SPARE)
    by_pattern: dict[str, list[tuple[int, int]]] = {}
    for r in spare.select("pattern", "size", "doc_id").collect():
        by_pattern.setdefault(r.pattern, []).append((r.size, r.doc_id))
    extra = [(doc,) for pattern, found in by_pattern.items() for doc in fill_gap(gaps[pattern], found)]
    chosen = F.broadcast(spark.createDataFrame(extra, "doc_id long").distinct().withColumn("extra", F.lit(1)))
    part = F.when(F.col("range") < F.col("cut"), 1).otherwise(F.coalesce("extra", F.lit(0)))
    copies = F.when(F.col("size") > 0, F.col("passes") + part).otherwise(0)
    mixed = planned.join(chosen, "doc_id", "left").select("doc_id", "size", "pattern", copies.alias("copies"))
    return mixed, sizes, targets


def mixed(documents: DataFrame, sources: Column, size: Column, weights: tuple[float, ...] = (5, 2, 1), seed: int = 17) -> DataFrame:
    """The mix itself: each row of ``documents`` as often as the mix takes it. Rows of equal doc_id are taken alike."""
    copies = mixed_copies(documents, sources, size, weights, seed)[0].groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    rows = documents.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"))
    taken = rows.join(copies.where("_copies > 0"), F.col("_id").eqNullSafe(F.col("doc_id")))
    return taken.select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("_row.*")
