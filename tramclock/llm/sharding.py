"""Even shards by longest-processing-time scheduling.

Rows that must stay together form a group. Groups are placed from the largest down, each on the shard with
the least bytes so far. Only groups that are large against a shard are placed one by one; there can be few of
them. The rest are first gathered into bundles by hash, so the schedule has a bounded number of items.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tramclock.llm.scratch import stored

#: Bundles for each shard. A group above the mean size of a bundle is placed on its own.
BUNDLES = 512
#: Parts of a shard that are numbered side by side.
PARTS = 1024


def schedule(sizes: dict[tuple[bool, int], int], shards: int) -> list[tuple[bool, int, int]]:
    """Place items from the largest down on the least-loaded shard: (alone, item, shard)."""
    loads = [(0, shard) for shard in range(shards)]
    placed = []
    for (alone, item), size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        placed.append((alone, item, shard))
        heapq.heappush(loads, (load + size, shard))
    return placed


def balanced_shards(rows: DataFrame, group: Column, size: Column, shards: int) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot``, gapless from 0 in each shard by ``doc_id``.

    Rows of equal ``group`` share a shard, and the shards' sums of ``size`` are as even as the groups allow. An
    empty table stays empty; repeated rows get slots of their own. Columns named shard or slot are replaced.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot").withColumns({"_group": F.xxhash64(group), "_size": size})
    groups = stored(rows.groupBy("_group").agg(F.sum("_size").alias("bytes")), "shard-groups")
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    bundles = shards * BUNDLES
    alone = F.col("bytes") * bundles > total
    items = groups.groupBy(
        alone.alias("alone"), F.when(alone, F.col("_group")).otherwise(F.pmod("_group", F.lit(bundles))).alias("item")
    ).agg(F.sum("bytes").alias("bytes"))
    placed = schedule({(r.alone, r.item): r.bytes for r in items.collect()}, shards)
    single = spark.createDataFrame([(i, s) for a, i, s in placed if a], "_group long, _single int")
    bundled = spark.createDataFrame([(i, s) for a, i, s in placed if not a], "_bundle long, _shared int")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    sharded = stored(
        rows.withColumn("_bundle", F.pmod("_group", F.lit(bundles)))
        .join(F.broadcast(single), "_group", "left")
        .join(F.broadcast(bundled), "_bundle", "left")
        .withColumns({"shard": F.coalesce("_single", "_shared"), "_part": part})
        .drop("_group", "_size", "_bundle", "_single", "_shared"),
        "shard-rows",
    )
    return with_slots(sharded)


def with_slots(sharded: DataFrame) -> DataFrame:
    """Number the rows of each shard: parts are numbered side by side, each after the rows of those before it."""
    counts = sharded.groupBy("shard", "_part").agg(F.count("*").alias("_rows")).collect()
    offsets, filled = [], {}
    for row in sorted(counts):
        offsets.append((row.shard, row._part, filled.get(row.shard, 0)))
        filled[row.shard] = filled.get(row.shard, 0) + row._rows
    before = sharded.sparkSession.createDataFrame(offsets, "shard int, _part long, _before long")
    others = [c for c in sharded.columns if c not in ("shard", "_part", "doc_id")]
    numbered = sharded.selectExpr(
        "*", f"row_number() OVER (PARTITION BY shard, _part ORDER BY {', '.join(f'`{c}`' for c in ['doc_id', *others])}) AS _row"
    )
    slot = (F.col("_before") + F.col("_row") - 1).alias("slot")
    return numbered.join(F.broadcast(before), ["shard", "_part"]).select(
        *[c for c in sharded.columns if c != "_part"], slot
    )
