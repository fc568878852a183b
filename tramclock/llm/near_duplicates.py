"""Near-duplicate documents by an inverted join of MinHash coordinates.

Texts with the same words form one class. Each class is posted under some of its signature's coordinate-value
pairs, and classes that meet under a pair have their equal coordinates counted over the whole signature. Those with
enough collisions fall into one candidate group. Inside a group the full shingle sets decide every link.

No step emits all pairs of a group: a walk through the group links each document to the one that reached it,
which is all that connected components need. Large groups are cut into blocks that meet pairwise.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tramclock.llm.components import connected_components
from tramclock.llm.scratch import stored
from tramclock.runtime import ship_package

SHINGLE = 5
#: Links need this share of common shingles, in hundredths.
SIMILAR = 75
COORDINATES = 128
#: Equal coordinates that make a candidate: almost five standard deviations below what a just similar pair has.
MATCHES = 72
#: Coordinates posted. A just similar pair meets under none of them once in ten million pairs.
POSTED = 12
#: Most classes, and bytes of text, of one block of a group.
BLOCK, BLOCK_BYTES = 2048, 16 << 20
CACHED_WORDS = 300_000
FILTER_BITS = 1 << 25
MULTIPLIERS = np.random.default_rng(5).integers(1, 1 << 62, COORDINATES, np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words, remembered for frequent use."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value


def shingles(words: list[bytes], hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words; a shorter text is one run, an empty one none."""
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs = (runs ^ codes[i : len(codes) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def signature(found: np.ndarray) -> np.ndarray:
    """Smallest value of the set under each of the hash functions."""
    lowest = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(found), 4096):
        np.minimum(lowest, (found[start : start + 4096] * MULTIPLIERS[:, None]).min(axis=1), out=lowest)
    return lowest


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode(errors="replace").lower().split()


def sketched(text: Column) -> Column:
    """Struct of the set's size, a key that texts of equal words share, posted pairs and short signature."""

    def sketch_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        coordinates = np.arange(POSTED, dtype=np.uint64)
        for texts in batches:
            sizes, keys, posts, signatures = [], [], [], []
            for text in texts:
                words = words_of(text.as_py())
                found = shingles(words, hashes)
                sizes.append(len(found))
                if not len(found):
                    keys.append(None), posts.append(None), signatures.append(None)
                    continue
                lowest = signature(found)
                keys.append(hashlib.blake2b(b" ".join(words), digest_size=16).digest())
                posts.append(((lowest[:POSTED] ^ coordinates) * MULTIPLIERS[:POSTED]).view(np.int64))
                signatures.append((lowest >> np.uint64(40)).astype("<u2").tobytes())
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(posts, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
                names=["n_shingles", "words_key", "posts", "signature"],
            )

    return F.arrow_udf(sketch_batches, "n_shingles long, words_key binary, posts array<long>, signature binary")(text)


def walk(count: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect whatever ``alike`` connects: each item is linked once, to the one that reached it first.

    ``alike(i, rest)`` tells which of ``rest`` are like item i.
    """
    rest = np.arange(count)
    while len(rest):
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            item = reached.pop()
            near = alike(item, rest)
            yield from ((item, int(other)) for other in rest[near])
            reached += rest[near].tolist()
            rest = rest[~near]


def by_signature(rows: pa.Table) -> Iterator[tuple[int, int]]:
    signatures = np.frombuffer(b"".join(rows.column("signature").to_pylist()), "<u2").reshape(-1, COORDINATES)
    return walk(len(signatures), lambda i, rest: (signatures[rest] == signatures[i]).sum(axis=1) >= MATCHES)


def by_shingles(rows: pa.Table) -> Iterator[tuple[int, int]]:
    hashes = WordHashes()
    sets = [shingles(words_of(t), hashes) for t in rows.column("text").to_pylist()]
    sizes = np.array([len(s) for s in sets])
    distinct, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    marked = np.zeros(len(distinct), bool)

    def alike(item: int, rest: np.ndarray) -> np.ndarray:
        own = numbers[ends[item] - sizes[item] : ends[item]]
        marked[own] = True
        shared = np.array([np.count_nonzero(marked[numbers[ends[i] - sizes[i] : ends[i]]]) for i in rest])
        marked[own] = False
        return 100 * shared >= SIMILAR * (sizes[rest] + sizes[item] - shared)

    return walk(len(sets), alike)


def linked(groups: DataFrame, keys: list[str], links: Callable[[pa.Table], Iterator[tuple[int, int]]]) -> DataFrame:
    """Links (a, b) between the ``id``s of each group of rows with equal ``keys``; groups have a bounded size."""

    def link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, held = None, []

        def close() -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(held)
            ids = rows.column("id").to_numpy()
            pairs = np.array([*links(rows)] if len(ids) > 1 else [], np.int64).reshape(-1, 2)
            if len(pairs):
                yield pa.RecordBatch.from_arrays([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], names=["a", "b"])

        for batch in batches:
            columns = np.stack([batch.column(k).to_numpy() for k in keys], axis=1)
            edges = [0, *(np.flatnonzero((columns[1:] != columns[:-1]).any(axis=1)) + 1), len(columns)]
            for start, end in zip(edges, edges[1:]):
                key = tuple(columns[start]) if end > start else open_key
                if held and key != open_key:
                    yield from close()
                    held = []
                open_key = key
                held.append(batch.slice(start, end - start))
        if held:
            yield from close()

    return groups.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link_batches, "a long, b long")


def in_blocks(members: DataFrame, group: str, blocks: Column) -> DataFrame:
    """Deal each group's rows to ``blocks`` blocks by id, and let every two blocks of a group meet once."""
    dealt = members.withColumn("_blocks", F.greatest(blocks.cast("int"), F.lit(1)))
    dealt = dealt.withColumn("_own", F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int"))
    met = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    met = met.where("_blocks = 1 OR _other != _own")
    return met.withColumns({"low": F.least("_own", "_other"), "high": F.greatest("_own", "_other")}).drop("_blocks", "_own", "_other")


def probably_in(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` whose ``id`` may be among ``ids``: all that are, and few others.

    A bitmap of FILTER_BITS hashed ids, 4 MB for any number of them, spares most texts the shuffle of the join that follows.
    """

    def bit() -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))

    part, place = F.floor(bit() / 32768).alias("_part"), (bit() % 32768).alias("_place")
    maps = ids.select(part, place).groupBy("_part").agg(F.bitmap_construct_agg("_place").alias("_map"))
    byte = F.conv(F.hex(F.expr("substring(_map, CAST(_place DIV 8 AS INT) + 1, 1)")), 16, 10).cast("int")
    placed = rows.select("*", part, place).join(F.broadcast(maps), "_part")
    return placed.where(F.getbit(byte, (F.col("_place") % 8).cast("int")) == 1).drop("_part", "_place", "_map")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Groups of near-duplicate texts of ``documents`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest doc_id that links lead to, and ``kept`` marks the document with that id. A text without
    words has no shingles and no links. Copies share their class's links. Rows that repeat a doc_id repeat in the result;
    a null doc_id is linked with nothing and kept.
    """
    ship_package(documents.sparkSession)
    sketches = documents.select("doc_id", F.octet_length("text").alias("bytes"), sketched(F.col("text")).alias("s"))
    sketches = sketches.select("doc_id", "bytes", "s.*")
    sketches = stored(sketches, "minhash-sketches")
    classes = sketches.where("words_key IS NOT NULL AND doc_id IS NOT NULL").groupBy("words_key").agg(F.min("doc_id").alias("id"))
    classes = stored(classes, "text-classes")
    leaders = sketches.select("doc_id", "posts", "signature").join(classes.withColumnRenamed("id", "doc_id"), "doc_id")
    leaders = stored(leaders.dropDuplicates(["doc_id"]).selectExpr("doc_id AS id", "posts", "signature"), "class-leaders")

    posts = leaders.select("id", F.explode("posts").alias("post"))
    shared = posts.groupBy("post").agg(F.count("*").alias("n")).where("n > 1")
    met = posts.join(shared, "post").join(leaders.select("id", "signature"), "id")
    candidates = linked(in_blocks(met, "post", F.ceil(F.col("n") / BLOCK)), ["post", "low", "high"], by_signature)
    groups = connected_components(candidates).selectExpr("node AS id", "component")

    texts = probably_in(documents.select(F.col("doc_id").alias("id"), "text"), groups).join(groups, "id")
    sizes = sketches.select(F.col("doc_id").alias("id"), "bytes").join(groups, "id")
    sizes = sizes.groupBy("component").agg(F.sum("bytes").alias("bytes"))
    blocks = in_blocks(texts.join(sizes, "component"), "component", F.ceil(F.col("bytes") / BLOCK_BYTES))
    links = linked(blocks, ["component", "low", "high"], by_shingles)
    components = connected_components(links).selectExpr("node AS id", "component")

    placed = classes.join(components, "id", "left").select("words_key", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return sketches.select("doc_id", "n_shingles", "words_key").join(placed, "words_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each group of near-duplicates, the one with the smallest doc_id.

    Of rows that repeat both id and text one stays. Rows without an id all stay.
    """
    kept = near_duplicates(documents.where("doc_id IS NOT NULL")).where("kept").select("doc_id").distinct()
    named = documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.unionByName(documents.where("doc_id IS NULL"))
