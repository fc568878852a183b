"""Jaccard join of the n-gram sets of texts through a prefix tree.

Sets with equal elements form one class. Classes meet in groups, and inside a group a prefix tree holds the sets, each
in one common order with the group's most frequent n-grams first. Texts that differ little then share most of their path,
and the overlap of a shared path with a probing set is counted once for all sets below it. A branch is left as soon as the
elements that remain on either side can no longer lift any of its sets to the required similarity.

Which classes have to meet follows from counting: if a set's values are dealt to more parts than two similar sets can have
differing elements, then some part is equal in both. Each set is posted once for every part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tramclock.llm.components import connected_components
from tramclock.llm.near_duplicates import WordHashes, in_blocks, linked, probably_in, walk, words_of
from tramclock.llm.scratch import stored
from tramclock.runtime import ship_package

WORDS = 3
#: Links need this share of common n-grams, in hundredths.
SIMILAR = 90
#: Text of one block of a group, in bytes.
BLOCK_BYTES = 16 << 20
#: Elements of one node of the prefix tree.
NODE = 24
#: Sets between two of these sizes are cut into equally many parts. The last step lies beyond any text.
BANDS = np.unique(np.floor(1.25 ** np.arange(170)).astype(np.int64))
MIX = np.uint64(0x9E3779B97F4A7C15)


def ngrams(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all runs of three words; a shorter text is one run, an empty one none."""
    words = words_of(text)
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs = (runs ^ codes[i : len(codes) - width + 1 + i]) * MIX
        runs ^= runs >> np.uint64(31)
    return np.unique(runs)


def part_keys(found: np.ndarray, band: int) -> np.ndarray:
    """One key for each part of the set, dealt as all sets of the band are.

    Two similar sets of the band differ in ``apart`` elements at most, so at least ``spare`` parts are equal. Empty parts
    get no key, unless a set has ``spare`` of them: only then could all equal parts be empty.
    """
    apart = int(BANDS[band + 1] - 1) * (100 - SIMILAR) // SIMILAR
    spare = 2 if apart else 1
    parts = apart + spare
    home = (found >> np.uint64(20)) % np.uint64(parts)
    totals, filled = np.zeros(parts, np.uint64), np.zeros(parts, bool)
    np.add.at(totals, home.astype(np.int64), (found ^ found >> np.uint64(29)) * MIX)
    filled[home.astype(np.int64)] = True
    keys = (totals ^ np.arange(parts, dtype=np.uint64) + np.uint64(band << 32)) * MIX
    keys ^= keys >> np.uint64(32)
    return keys if parts - filled.sum() >= spare else keys[filled]


def sketched(text: Column) -> Column:
    """Struct of the set's size, a key that equal sets share, and the keys under which similar sets meet."""

    def sketch_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for texts in batches:
            sizes, keys, posts = [], [], []
            for text in texts:
                found = ngrams(text.as_py(), hashes)
                sizes.append(len(found))
                if not len(found):
                    keys.append(None), posts.append(None)
                    continue
                keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                band = int(np.searchsorted(BANDS, len(found), "right")) - 1
                own = part_keys(found, band)
                if 100 * len(found) >= SIMILAR * BANDS[band + 1]:
                    own = np.concatenate([own, part_keys(found, band + 1)])
                posts.append(own.view(np.int64))
            columns = [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(posts, pa.list_(pa.int64()))]
            yield pa.StructArray.from_arrays(columns, names=["n_shingles", "set_key", "posts"])

    return F.arrow_udf(sketch_batches, "n_shingles long, set_key binary, posts array<long>")(text)


class PrefixTree:
    """Sets in a common order as paths of nodes; sets that begin alike share nodes."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        values, numbers, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        place = np.empty(len(values), np.int32)
        place[np.argsort(-counts, kind="stable")] = np.arange(len(values))
        ordered = np.split(place[numbers], np.cumsum(self.sizes)[:-1])
        self.sets = [np.sort(s) for s in ordered]
        self.marked = np.zeros(len(values) + 1, bool)
        nodes: dict[tuple[int, bytes], int] = {}
        paths = []
        for found in self.sets:
            packed, node, path = found.tobytes(), -1, []
            for start in range(0, len(packed), 4 * NODE):
                node = nodes.setdefault((node, packed[start : start + 4 * NODE]), len(nodes))
                path.append(node)
            paths.append(path)
        self.ends = np.array([path[-1] for path in paths])
        self.parents = np.fromiter((parent for parent, _ in nodes), np.int64, len(nodes))
        held = [np.frombuffer(packed, np.int32) for _, packed in nodes]
        self.last = np.array([h[-1] for h in held])
        self.elements = np.full((len(held), NODE), len(values), np.int32)
        for row, elements in zip(self.elements, held):
            row[: len(elements)] = elements
        flat = np.concatenate([np.array(path) for path in paths])
        owners = np.repeat(self.sizes, [len(path) for path in paths])
        self.shortest, self.longest = np.full(len(nodes), np.iinfo(np.int64).max), np.zeros(len(nodes), np.int64)
        np.minimum.at(self.shortest, flat, owners)
        np.maximum.at(self.longest, flat, owners)
        steps = np.concatenate([np.arange(len(path)) for path in paths])
        self.levels = [np.unique(flat[steps == step]) for step in range(steps.max() + 1)]
        self.depth = np.zeros(len(nodes) + 1, np.int64)
        for level in self.levels:
            self.depth[level] = self.depth[self.parents[level]] + (self.elements[level] < len(values)).sum(1)

    def similar(self, item: int) -> np.ndarray:
        """Which sets are similar to that of ``item``, itself included."""
        own = self.sets[item]
        self.marked[own] = True
        shared, open_nodes = np.zeros(len(self.depth), np.int64), np.zeros(len(self.depth), bool)
        open_nodes[-1] = True  # The root, parent of the first level.
        for level in self.levels:
            level = level[open_nodes[self.parents[level]]]
            if not len(level):
                break
            shared[level] = shared[self.parents[level]] + self.marked[self.elements[level]].sum(1)
            left = np.minimum(len(own) - np.searchsorted(own, self.last[level], "right"), self.longest[level] - self.depth[level])
            open_nodes[level] = self.enough(shared[level] + left, len(own) + self.shortest[level])
        self.marked[own] = False
        return open_nodes[self.ends] & self.enough(shared[self.ends], len(own) + self.sizes)

    @staticmethod
    def enough(shared: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether two sets with these sizes in total are similar when they share that many elements."""
        return (100 + SIMILAR) * shared >= SIMILAR * sizes


def links_by_tree(rows: pa.Table) -> Iterator[tuple[int, int]]:
    hashes = WordHashes()
    tree = PrefixTree([ngrams(text, hashes) for text in rows.column("text").to_pylist()])
    return walk(len(tree.sets), lambda item, rest: tree.similar(item)[rest])


def linked_documents(documents: DataFrame) -> DataFrame:
    """Groups of ``documents`` (doc_id, text) that links connect: doc_id, n_shingles, component_id.

    ``component_id`` is the smallest doc_id that links lead to. A text without words has no n-grams and no links. Equal sets
    share their class's links. Rows that repeat a doc_id repeat in the result, and a null doc_id is linked with nothing.
    """
    ship_package(documents.sparkSession)
    sketches = documents.select("doc_id", F.octet_length("text").alias("bytes"), sketched(F.col("text")).alias("s"))
    sketches = stored(sketches.select("doc_id", "bytes", "s.*"), "ngram-sketches")
    classes = sketches.where("set_key IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("id"))
    classes = stored(classes, "ngram-classes")
    leaders = sketches.select("doc_id", "set_key", "posts").join(classes.selectExpr("set_key", "id AS doc_id"), ["doc_id", "set_key"])
    leaders = stored(leaders.selectExpr("doc_id AS id", "posts"), "ngram-leaders")

    posts = leaders.select("id", F.explode("posts").alias("post"))
    first = posts.groupBy("post").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    meetings = posts.join(first, "post").where("id > low").selectExpr("id AS a", "low AS b")
    groups = connected_components(meetings).selectExpr("node AS id", "component")

    members = classes.join(groups, "id")
    texts = probably_in(documents.select(F.col("doc_id").alias("id"), "text"), members).join(groups, "id")
    sizes = sketches.select(F.col("doc_id").alias("id"), "bytes").join(groups, "id").groupBy("component").agg(F.sum("bytes").alias("bytes"))
    blocks = in_blocks(texts.join(sizes, "component"), "component", F.ceil(F.col("bytes") / BLOCK_BYTES))
    components = connected_components(linked(blocks, ["component", "low", "high"], links_by_tree)).selectExpr("node AS id", "component")

    placed = classes.join(components, "id", "left").select("set_key", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return sketches.join(placed, "set_key", "left").select("doc_id", "n_shingles", component.alias("component_id"))
