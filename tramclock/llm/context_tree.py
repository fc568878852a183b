"""Language-model scores by context-tree weighting over bytes.

A text is its lower-cased words, each followed by a space, and an end mark. Every byte is split into eight binary
choices. For each choice the bytes before it in the running text, none up to DEPTH of them, give a chain of contexts,
each with a Krichevsky-Trofimov estimate from the training texts. Context-tree weighting mixes the estimates of all
depths by how well each context explained the training texts. The result is a code length for every byte.

A byte's probability depends on itself and the DEPTH bytes before it alone. So the corpus is first reduced to its
distinct runs of DEPTH + 1 bytes with counts, the model codes each run once, and documents look their runs up:
frequent ones in a small table that every task holds, all others by a join. No context is left out, so the model grows
with the corpus. Contexts that end in the same ROOT bytes form a branch of the tree, which one task fits on its own; the
trunk above the branches has at most 256 ** ROOT nodes.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tramclock.llm.scratch import stored
from tramclock.runtime import ship_package

DEPTH = 6
ROOT = 2
#: Words, and runs of bytes, in the tables that every task holds.
FREQUENT = 50_000
FREQUENT_RUNS = 2_000_000
#: Distinct words that a task counts before it hands them on.
COUNTED = 400_000
#: Bytes, and distinct runs, that a task works on at once.
SLICE = 1 << 20
BRANCHES = 1 << 19
#: Runs that a task counts before it hands them on.
COUNTED_RUNS = 1 << 22
#: Bits of a run below the context that names its branch.
BRANCH_BITS = 8 * (DEPTH + 1 - ROOT)
#: The end of a text, coded as a word of its own. No word holds a line break.
END = b"\n"


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, then the end mark."""
    return [*(text or "").encode(errors="replace").lower().split(), END]


def byte_runs(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every byte with the DEPTH bytes before it as one number, nearest first and the byte itself last, and its text's index.

    A text starts as if after end marks. Runs come in slices, so that long texts take little memory.
    """

    def runs() -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(part) for part in parts])
        # Eight bytes from every place on, read as one number: the context's DEPTH bytes, then the byte itself.
        eight = np.ndarray(lengths.sum(), "<i8", b"".join([*parts, bytes(8)]), strides=(1,))
        whole = np.ones(len(eight), bool)
        whole[(np.cumsum(lengths)[:, None] - np.arange(1, DEPTH + 1)).ravel()] = False
        eight = eight[whole]
        return (eight & (1 << 8 * DEPTH) - 1) << 8 | eight >> 8 * DEPTH & 255, np.repeat(owners, lengths - DEPTH)

    parts, owners, size = [], [], 0
    for owner, text in enumerate(texts):
        data = END * DEPTH + b" ".join(words_of(text))
        for start in range(0, len(data) - DEPTH, SLICE):
            parts.append(data[start : start + SLICE + DEPTH])
            owners.append(owner)
            size += len(parts[-1])
            if size >= SLICE:
                yield runs()
                parts, owners, size = [], [], 0
    if parts:
        yield runs()


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series at x + 8, brought back by the recurrence."""
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(math.prod(x + i for i in range(8)))


def kt_block(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - math.log(math.pi)


@dataclass
class Level:
    """Binary nodes of one depth: bits seen, those that were one, the log weighted probability and the weight of stopping here."""

    total: np.ndarray
    ones: np.ndarray
    weighted: np.ndarray
    stop: np.ndarray

    @classmethod
    def fit(cls, total: np.ndarray, ones: np.ndarray, split: np.ndarray | None) -> Level:
        """``split``: log probability that the next depth's contexts give together, None at the greatest depth."""
        block = kt_block(total - ones, ones)
        if split is None:
            return cls(total, ones, block, np.ones(len(total)))
        return cls(total, ones, np.logaddexp(block, split) - math.log(2), 1 / (1 + np.exp(np.clip(split - block, -700, 700))))

    def mix(self, node: np.ndarray, deeper: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Probability of a one at ``node``, given that of the next depth; contexts never seen there predict as this one."""
        own = (self.ones[node] + 0.5) / (self.total[node] + 1)
        return np.where(known, self.stop[node] * own + (1 - self.stop[node]) * deeper, own)


def shorter(node: np.ndarray) -> np.ndarray:
    """The same binary choice after a context without its farthest byte, the last one before the bits."""
    return node >> 16 << 8 | node & 255


def fit_branches(run: np.ndarray, n: np.ndarray, bit: int) -> tuple[np.ndarray, list[tuple[Level, np.ndarray]]]:
    """Fit one binary choice of whole branches, from depth DEPTH up to ROOT.

    Gives the keys of the nodes at depth ROOT (context, then the byte's bits so far) and, deepest first, each depth's
    nodes with every run's place among them.
    """
    byte = run & 255
    key = run >> 8 << 8 | 1 << bit | byte >> (8 - bit)
    total, ones, split, place, levels = n, n * (byte >> (7 - bit) & 1), None, None, []
    for depth in range(DEPTH, ROOT - 1, -1):
        nodes, parent = np.unique(key, return_inverse=True)
        total, ones = (np.bincount(parent, counts, len(nodes)) for counts in (total, ones))
        level = Level.fit(total, ones, None if split is None else np.bincount(parent, split, len(nodes)))
        place = parent if place is None else parent[place]
        levels.append((level, place))
        key, split = shorter(nodes), level.weighted
    return nodes, levels


def vocabulary(documents: DataFrame) -> DataFrame:
    """Every distinct word (binary) of ``documents`` (text, held_out) with its count in the training texts."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            full = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
            counts.clear()
            return full

        for batch in batches:
            for text, held_out in zip(batch.column("text"), batch.column("held_out")):
                words = words_of(text.as_py())
                counts.update(dict.fromkeys(words, 0) if held_out.as_py() else words)
                if len(counts) > COUNTED:
                    yield flush()
        yield flush()

    counted = documents.select("text", "held_out").mapInArrow(count_batches, "word binary, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def branch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted runs and their counts, regrouped so that no branch is cut."""
    held, size, enough = [], 0, BRANCHES
    for batch in batches:
        held.append((batch.column("run").to_numpy(), batch.column("n").to_numpy()))
        size += len(batch)
        if size >= enough:
            run, n = map(np.concatenate, zip(*held))
            cut = int(np.searchsorted(run, run[-1] >> BRANCH_BITS << BRANCH_BITS))
            if cut:
                yield run[:cut], n[:cut]
            held, size = [(run[cut:], n[cut:])], len(run) - cut
            enough = max(BRANCHES, 2 * size)
    if size:
        yield tuple(map(np.concatenate, zip(*held)))


def run_counts(documents: DataFrame) -> DataFrame:
    """Every distinct run of ``documents`` (text, held_out) with its count in the training texts."""

    def added_up(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        run, n = map(np.concatenate, zip(*counted))
        order = np.argsort(run, kind="stable")
        run = run[order]
        first = np.flatnonzero(np.append(True, run[1:] != run[:-1]))
        return run[first], np.add.reduceat(n[order], first)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted, size = [], 0
        for batch in batches:
            texts, held_out = batch.column("text"), batch.column("held_out")
            for learned, chosen in ((1, texts.filter(pc.invert(held_out))), (0, texts.filter(held_out))):
                for run, _ in byte_runs(text.as_py() for text in chosen):
                    distinct, n = np.unique(run, return_counts=True)
                    counted.append((distinct, n * learned))
                    size += len(distinct)
                    if size >= COUNTED_RUNS:
                        counted = [added_up(counted)]
                        size = len(counted[0][0])
                        if size >= COUNTED_RUNS // 2:
                            yield pa.RecordBatch.from_arrays([*map(pa.array, counted[0])], names=["run", "n"])
                            counted, size = [], 0
        if counted:
            yield pa.RecordBatch.from_arrays([*map(pa.array, added_up(counted))], names=["run", "n"])

    return documents.select("text", "held_out").mapInArrow(count_batches, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))


def fit_trunk(branches: DataFrame) -> list[Level]:
    """Levels from depth ROOT - 1 up to 0, every possible node in its place; only their sums reach Spark's driver."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, n in branch_batches(batches):
            for bit in range(8):
                nodes, levels = fit_branches(run, n, bit)
                above, parent = np.unique(shorter(nodes), return_inverse=True)
                top = levels[-1][0]
                sums = [pa.array(np.bincount(parent, values, len(above))) for values in (top.total, top.ones, top.weighted)]
                yield pa.RecordBatch.from_arrays([pa.array(above), *sums], names=["node", "total", "ones", "split"])

    rows = branches.mapInArrow(sum_batches, "node long, total double, ones double, split double").groupBy("node")
    rows = rows.agg(*(F.sum(c).alias(c) for c in ("total", "ones", "split"))).toArrow()
    node, *sums = (rows.column(c).to_numpy() for c in rows.column_names)
    sums = [np.bincount(node, values, 256**ROOT) for values in sums]
    trunk = [Level.fit(*sums)]
    for depth in range(ROOT - 1, 0, -1):
        parent = shorter(np.arange(256 ** (depth + 1)))
        sums = [np.bincount(parent, values, 256**depth) for values in (trunk[-1].total, trunk[-1].ones, trunk[-1].weighted)]
        trunk.append(Level.fit(*sums))
    return trunk


def coded_runs(counts: DataFrame) -> DataFrame:
    """Add ``coded`` to runs and their counts: the log10 probability of the run's last byte after the others."""
    branches = counts.select("run", "n").repartition(F.shiftright("run", BRANCH_BITS)).sortWithinPartitions("run")
    trunk = fit_trunk(branches)

    def code_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, n in branch_batches(batches):
            coded = np.zeros(len(run))
            for bit in range(8):
                byte = run & 255
                one, known = np.full(len(run), 0.5), np.zeros(len(run), bool)
                places = [(level, run >> 8 * (DEPTH + 1 - depth) << 8 | 1 << bit | byte >> (8 - bit)) for depth, level in zip(range(ROOT - 1, -1, -1), trunk)]
                for level, node in fit_branches(run, n, bit)[1] + places:
                    one, known = level.mix(node, one, known), level.total[node] > 0
                coded += np.log10(np.where(byte >> (7 - bit) & 1, one, 1 - one))
            yield pa.RecordBatch.from_arrays([pa.array(run), pa.array(n), pa.array(coded)], names=["run", "n", "coded"])

    return branches.mapInArrow(code_batches, "run long, n long, coded double")


def frequent_runs(coded: DataFrame) -> Column:
    """Whether a run is among the most frequent, at most FREQUENT_RUNS of them."""
    size = F.floor(8 * F.log2("n"))
    least, held = None, 0
    for row in coded.where("n > 0").groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        held += row["count"]
        if held > FREQUENT_RUNS:
            break
        least = row["size"]
    return F.coalesce(size >= F.lit(least), F.lit(False))


def score_documents(documents: DataFrame) -> DataFrame:
    """Code every text of ``documents`` (doc_id, text, held_out), learning from those not held out.

    Gives one row per row: doc_id, held_out, n_tokens, n_known, train_tokens, base_score (smoothed word frequencies) and
    score (the context tree), both as log10 probabilities. A null text is empty, and an empty text is its end mark alone.
    Without training texts every byte costs eight bits.
    """
    spark = documents.sparkSession
    ship_package(spark)
    documents = documents.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    words = stored(vocabulary(documents), "vocabulary")
    trained, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()
    words = words.withColumn("base", F.log10((F.col("n") + 0.5) / F.lit(trained + 0.5 * (distinct + 1))))
    top = words.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    runs = stored(coded_runs(stored(run_counts(documents), "run-counts")), "coded-runs")
    often = frequent_runs(runs)
    top_runs = runs.where(often).select("run", "coded").toArrow()
    frequent = spark.sparkContext.broadcast((
        {w: (int(n > 0), b) for w, n, b in zip(*(top.column(c).to_pylist() for c in ("word", "n", "base")))},
        # The last code, 0, is that of runs not found, whose place is -1.
        top_runs.column("run").to_numpy(), np.append(top_runs.column("coded").to_numpy(), 0.0),
    ))

    def lookup_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Sums over each text's frequent words and runs, then its other words with their counts and its other runs."""
        known_words, known_runs, codes = frequent.value
        places = pd.Index(known_runs)
        for texts in batches:
            sums, offsets, rare, times = [], [0], [], []
            for text in texts:
                words = words_of(text.as_py())
                known, base = 0, 0.0
                for word, n in Counter(words).items():
                    if entry := known_words.get(word):
                        known, base = known + n * entry[0], base + n * entry[1]
                    else:
                        rare.append(bytes(word))
                        times.append(n)
                offsets.append(len(rare))
                sums.append((len(words), known, base))
            coded, others, ends = np.zeros(len(texts)), [np.empty(0, np.int64)], np.zeros(len(texts) + 1, np.int32)
            for run, owner in byte_runs(text.as_py() for text in texts):
                at = places.get_indexer(run)
                coded += np.bincount(owner, codes[at], len(texts))
                others.append(run[at < 0])
                ends[1:] += np.bincount(owner[at < 0], minlength=len(texts))
            ends = np.cumsum(ends, dtype=np.int32)
            listed = pa.StructArray.from_arrays([pa.array(rare, pa.binary()), pa.array(times, pa.int64())], names=["word", "times"])
            yield pa.StructArray.from_arrays(
                [
                    *(pa.array(c, t) for c, t in zip(zip(*sums), (pa.int64(), pa.int64(), pa.float64()))), pa.array(coded),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), listed), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(others))),
                ],
                names=["n_tokens", "known", "base", "coded", "words", "runs"],
            )

    lookup = F.arrow_udf(lookup_batches, "n_tokens long, known long, base double, coded double, words array<struct<word: binary, times: long>>, runs array<long>")
    # Written with a number for each row, as ids can repeat or be missing.
    texts = stored(documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", lookup("text").alias("found")), "looked-up-texts")
    # Each word and run has one row to join, so hashing these tables spares sorting the texts' many rows.
    by_word = texts.select("row", F.inline("found.words")).join(words.hint("shuffle_hash"), "word").select(
        "row", F.when(F.col("n") > 0, F.col("times")).otherwise(0).alias("known"), (F.col("times") * F.col("base")).alias("base")
    )
    by_run = texts.select("row", F.explode("found.runs").alias("run")).join(runs.where(~often).hint("shuffle_hash"), "run").select("row", "coded")
    own = texts.select("row", "doc_id", "held_out", "found.n_tokens", "found.known", "found.base", "found.coded")
    parts = own.unionByName(by_word, allowMissingColumns=True).unionByName(by_run, allowMissingColumns=True)
    return parts.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("held_out").alias("held_out"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("known").alias("n_known"),
        F.lit(trained).cast("long").alias("train_tokens"),
        F.sum("base").alias("base_score"),
        F.sum("coded").alias("score"),
    ).drop("row")
