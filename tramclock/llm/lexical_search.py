"""Ranked search by words with range-maximum tables over posting lists.

The index holds blocks of documents: for each word of a block, the documents with it and how often they use it. Inside a
group of blocks, every posting list gets a sparse table that names the document of greatest impact in any range. The sum
of a query's range maxima bounds the score of every document in that range. Ranges are taken best first; each is split at
the document of its greatest single impact, which is scored in full, and the search ends when no range left can beat the
k-th score. The result is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tramclock.llm.scratch import stored
from tramclock.runtime import ship_package

#: A word is a run of ASCII letters, digits and all characters beyond ASCII; only A to Z are lower-cased.
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: A block of the index is closed when it has this many postings. Smaller ones, the last of each task, are searched together.
BLOCK = 1 << 20
#: Queries that travel together.
SLAB = 1024
#: Ranges split at once; the number doubles from step to step.
WAVE = 32


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLDED).split()


class WordNumbers(dict):
    """Numbers for words in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def listed(values: np.ndarray, ends: list[int] | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values))


def indexed(documents: DataFrame) -> DataFrame:
    """An inverted index of ``documents`` (doc_id, text), written once: block, postings, word, docs, counts.

    The row without a word lists the doc_ids and lengths of the block's documents. In the others ``docs`` are places in
    that list; ``postings`` counts those of the whole block. Documents without words, and rows without a doc_id, are left out; rows that repeat stay.
    """
    ship_package(documents.sparkSession)

    def block_rows(ids: list[int], lengths: list[int], held: list[np.ndarray], counts: list[np.ndarray], words: WordNumbers) -> pa.RecordBatch:
        places = np.repeat(np.arange(len(ids)), [len(h) for h in held])
        numbers = np.concatenate(held)
        order = np.argsort(numbers, kind="stable")
        ends = np.cumsum(np.bincount(numbers, minlength=len(words))) + len(ids)
        # A random name keeps blocks of different tasks apart.
        block = np.random.default_rng().integers(1 << 40, 1 << 62)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(len(words) + 1, block)), pa.array(np.full(len(words) + 1, len(numbers))), pa.array([None, *words], pa.binary()),
                listed(np.concatenate([np.array(ids, np.int64), places[order]]), np.concatenate([[len(ids)], ends])),
                listed(np.concatenate([np.array(lengths, np.int32), np.concatenate(counts)[order]]), np.concatenate([[len(ids)], ends])),
            ],
            names=["block", "postings", "word", "docs", "counts"],
        )

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, held, counts, words, postings = [], [], [], [], WordNumbers(), 0
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = words_of(text.as_py())
                if not found:
                    continue
                tally = Counter(found)
                ids.append(doc), lengths.append(len(found))
                held.append(np.fromiter(map(words.__getitem__, tally), np.int64, len(tally)))
                counts.append(np.fromiter(tally.values(), np.int32, len(tally)))
                postings += len(tally)
                if postings >= BLOCK:
                    yield block_rows(ids, lengths, held, counts, words)
                    ids, lengths, held, counts, words, postings = [], [], [], [], WordNumbers(), 0
        if ids:
            yield block_rows(ids, lengths, held, counts, words)

    rows = documents.where("doc_id IS NOT NULL").select("doc_id", F.col("text").cast("binary").alias("text"))
    return stored(rows.mapInArrow(index_batches, "block long, postings long, word binary, docs array<long>, counts array<int>"), "word-index")


class RangeMaxima:
    """Posting lists of one group of documents, laid end to end, with the place of the greatest impact in any range."""

    def __init__(self, lists: np.ndarray, docs: np.ndarray, impacts: np.ndarray, documents: int) -> None:
        order = np.lexsort((docs, lists))
        self.documents, self.docs, self.impacts = documents, docs[order], impacts[order]
        self.keys = lists[order] * documents + self.docs
        longest = np.bincount(lists).max(initial=1)
        table = [np.arange(len(docs), dtype=np.int32)]
        while 2 << len(table) - 1 <= longest:
            half = 1 << len(table) - 1
            left, right = table[-1], np.append(table[-1][half:], np.full(half, len(docs) - 1, np.int32))
            table.append(np.where(self.impacts[left] >= self.impacts[right], left, right))
        self.table = np.stack(table)

    def greatest(self, lists: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greatest impact and its document for each range of documents (rows) and list (columns); 0 where a range is empty."""
        first = np.searchsorted(self.keys, lists * self.documents + low[:, None])
        last = np.searchsorted(self.keys, lists * self.documents + high[:, None])
        filled = last > first
        level = np.frexp(np.maximum(last - first, 1))[1] - 1
        end = np.maximum(last - (1 << level), 0)
        first = np.minimum(first, len(self.keys) - 1)
        left, right = self.table[level, first], self.table[level, end]
        found = np.where(self.impacts[left] >= self.impacts[right], left, right)
        return np.where(filled, self.impacts[found], 0), self.docs[found]

    def best(self, lists: np.ndarray, repeats: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k documents with the highest positive scores and these scores; ties go to the earlier document."""
        low, high = np.array([0]), np.array([self.documents])
        found, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        bounds, splits = self.bounds(lists, repeats, low, high)
        wave = WAVE
        while True:
            worst, last = (scores[-1], found[-1]) if len(found) == k else (0, -1)
            open_ranges = np.flatnonzero((bounds > worst) | (bounds == worst) & (low < last))
            if not len(open_ranges):
                return found, scores
            low, high, bounds, splits = (a[open_ranges] for a in (low, high, bounds, splits))
            order = np.argsort(-bounds, kind="stable")
            taken, rest = order[:wave], order[wave:]
            wave *= 2
            docs = splits[taken]
            full = (self.greatest(lists, docs, docs + 1)[0] * repeats).sum(1)
            found, scores = np.concatenate([found, docs]), np.concatenate([scores, full])
            top = np.lexsort((found, -scores))[:k]
            found, scores = found[top], scores[top]
            lows, highs = np.concatenate([low[taken], docs + 1]), np.concatenate([docs, high[taken]])
            lows, highs = lows[lows < highs], highs[lows < highs]
            new_bounds, new_splits = self.bounds(lists, repeats, lows, highs)
            low, high = np.concatenate([low[rest], lows]), np.concatenate([high[rest], highs])
            bounds, splits = np.concatenate([bounds[rest], new_bounds]), np.concatenate([splits[rest], new_splits])

    def bounds(self, lists: np.ndarray, repeats: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each range, the most that a document in it can score, and the document to split it at."""
        impacts, docs = self.greatest(lists, low, high)
        impacts = impacts * repeats
        return impacts.sum(1), docs[np.arange(len(low)), impacts.argmax(1)]


def flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All elements of a list column, and the row each comes from."""
    column = column.combine_chunks()
    return pc.list_flatten(column).to_numpy(), pc.list_parent_indices(column).to_numpy()


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k documents of ``index`` that match each of ``queries`` (item_id, text) best: item_id, rank, doc_id, score.

    Rare words weigh more, and a word counts less in a long document. Only documents with a score above 0 are returned, ties by
    ascending doc_id. Rows of ``queries`` that repeat id and text are answered once; a text without words has no answer.
    """
    spark = index.sparkSession
    ship_package(spark)
    lengths = index.where("word IS NULL")
    words = F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)
    small = F.col("postings") < BLOCK / 2
    n, total, remains = (x or 0 for x in lengths.agg(F.sum(F.size("docs")), F.sum(words), F.sum(F.when(small, F.col("postings")))).first())

    def query_words(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([words_of(text.as_py()) for text in batch], pa.list_(pa.binary()))

    asked = queries.select("item_id", "text").distinct().withColumn("query", F.monotonically_increasing_id())
    asked = stored(asked.select("query", "item_id", F.arrow_udf(query_words, "array<binary>")(F.col("text").cast("binary")).alias("words")), "queries")
    slabs = asked.count() // SLAB + 1
    slab: Column = F.pmod(F.xxhash64("query"), F.lit(slabs)).cast("int")
    wanted = asked.select("query", slab.alias("slab"), F.explode("words").alias("word")).groupBy("slab", "word", "query").agg(F.count("*").alias("repeats"))
    wanted = wanted.groupBy("slab", "word").agg(F.collect_list(F.struct("query", "repeats")).alias("uses"))
    wanted = wanted.select("slab", "word", F.col("uses.query").alias("queries"), F.col("uses.repeats").alias("repeats"))

    postings = stored(index.join(wanted.select("word").distinct(), "word"), "query-postings")
    spread = postings.groupBy("word").agg(F.sum(F.size("docs")).alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n) + 2) / (2 * F.col("df") + 1)))
    wanted = wanted.join(spread, "word").select("slab", "word", weight.alias("weight"), "queries", "repeats")
    everywhere = lengths.withColumn("slab", F.explode(F.sequence(F.lit(0), F.lit(slabs - 1))))
    rows = postings.join(wanted, "word").unionByName(everywhere, allowMissingColumns=True)
    group = F.when(small, F.pmod(F.xxhash64("block"), F.lit(remains // BLOCK + 1))).otherwise(F.col("block"))

    def search_group(rows: pa.Table) -> pa.Table:
        whole = pc.is_null(rows.column("word"))
        heads, lists = rows.filter(whole), rows.filter(pc.invert(whole))
        ids, _ = flat(heads.column("docs"))
        length, owner = flat(heads.column("counts"))
        by_id = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[by_id] = np.arange(len(ids))
        starts = dict(zip(heads.column("block").to_pylist(), np.searchsorted(owner, np.arange(heads.num_rows)).tolist()))
        names = lists.column("word").combine_chunks().dictionary_encode()
        numbers = names.indices.to_numpy()
        if not len(numbers):
            return pa.table({"query": pa.array([], pa.int64()), "doc_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        docs, row = flat(lists.column("docs"))
        docs = docs + np.array([starts[b] for b in lists.column("block").to_pylist()])[row]
        often = flat(lists.column("counts"))[0].astype(np.int64)
        norm = 100 - 25 + 25 * length[docs].astype(np.int64) * n // total
        impacts = lists.column("weight").to_numpy()[row] * (1_000_000_000 * often // (1000 * often + 12 * norm))
        maxima = RangeMaxima(numbers[row].astype(np.int64), place[docs], impacts, len(ids))

        _, one_each = np.unique(numbers, return_index=True)
        uses = lists.take(pa.array(one_each))
        asking, word = flat(uses.column("queries"))
        repeats = flat(uses.column("repeats"))[0]
        order = np.argsort(asking, kind="stable")
        names_of, cuts = np.unique(asking[order], return_index=True)
        answers = []
        for query, part in zip(names_of, np.split(order, cuts[1:])):
            found, scores = maxima.best(word[part].astype(np.int64), repeats[part], k)
            answers.append((np.full(len(found), query), ids[by_id[found]], scores))
        return pa.table(dict(zip(["query", "doc_id", "score"], map(np.concatenate, zip(*answers)))))

    found = rows.groupBy(group.alias("group"), "slab").applyInArrow(search_group, "query long, doc_id long, score long").where("score > 0")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(asked.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")
