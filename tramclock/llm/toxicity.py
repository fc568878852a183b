"""Toxicity scores from subword embeddings and a linear softmax.

Each word is the mean of hashed vectors of its character n-grams, a window of words is the mean of its word
vectors, and a softmax layer over that mean gives the window's toxicity. Vectors and layer are trained
together in numpy. A misspelt or inflected word shares most n-grams with the known one, so it scores alike.
A document scores as its most toxic window: one insult in a long text is not averaged away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tramclock.runtime import ship_package

BUCKETS = 1 << 16
DIMENSIONS = 8
NGRAMS = (3, 4, 5)
WINDOW = 5
THRESHOLD = 0.3
#: Share of the training loss that toxic documents carry, however rare they are.
TOXIC_WEIGHT = 0.4
CACHED_WORDS = 300_000
#: Words whose subwords are handled at once in training.
SLICE = 20_000
#: Largest number of labelled documents the model is fitted on, half of them toxic where there are enough.
TRAINING_ROWS = 6_000


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words between white space, without outer punctuation."""
    words = (text or "").lower().encode(errors="replace").split()
    return [w.strip(b".,;:!?()[]{}\"'*&%$#|-_") for w in words]


def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of all words, their ends marked, and for each the index of its word."""
    lengths = np.array([len(w) + 2 for w in words], np.int64)
    codes = np.frombuffer(b"".join(b"<" + w + b">" for w in words), np.uint8).astype(np.uint32)
    word = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(codes))
    buckets, owners = [], []
    for n in NGRAMS:
        starts = np.flatnonzero(left >= n)
        grams = np.full(len(starts), n, np.uint32)
        for i in range(n):
            grams = (grams ^ codes[starts + i]) * np.uint32(0x01000193)
        buckets.append((grams ^ (grams >> np.uint32(15))) % np.uint32(BUCKETS))
        owners.append(word[starts])
    return np.concatenate(buckets), np.concatenate(owners)


@dataclass
class ToxicityModel:
    """``weights`` is each subword's vector times the softmax layer: its share of a window's log-odds."""

    weights: np.ndarray
    bias: float

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """The mean weight of each word's subwords; words without any count nothing."""
        buckets, owners = subwords(words)
        counts = np.bincount(owners, minlength=len(words))
        return np.bincount(owners, self.weights[buckets], minlength=len(words)) / np.maximum(counts, 1)

    def score(self, word_scores: np.ndarray) -> float:
        """Toxicity of a document from the scores of its words; a text without words has only the bias."""
        best = window_means(word_scores).max() if len(word_scores) else 0.0
        return float(1 / (1 + np.exp(-np.clip(best + self.bias, -30, 30))))


def window_means(values: np.ndarray) -> np.ndarray:
    """Means of all runs of WINDOW values; a shorter text is padded with zeros."""
    if len(values) < WINDOW:
        return np.array([values.sum() / WINDOW])
    sums = np.concatenate([[0.0], np.cumsum(values)])
    return (sums[WINDOW:] - sums[:-WINDOW]) / WINDOW


def train(texts: list[str], toxic: list[int], epochs: int = 40, rate: float = 1.0, seed: int = 7) -> ToxicityModel:
    """Fit vectors and softmax layer on labelled texts.

    Every pass scores all windows, picks each document's most toxic one and follows the gradient of the log
    loss there, with AdaGrad steps. The first pass spreads a toxic label over the whole document.
    """
    rng = np.random.default_rng(seed)
    vocabulary: dict[bytes, int] = {}
    documents = [np.array([vocabulary.setdefault(w, len(vocabulary)) for w in words_of(t)], np.int64) for t in texts]
    labels = np.array(toxic, float)
    kept = [i for i, d in enumerate(documents) if len(d)]
    documents, labels = [documents[i] for i in kept], labels[kept]
    if not documents or labels.min() == labels.max():
        return ToxicityModel(np.zeros(BUCKETS), -10.0 if not len(labels) or labels.max() == 0 else 10.0)
    words = [*vocabulary]
    slices = []  # Subwords of SLICE words each, in small integers: they take most of the memory.
    for start in range(0, len(words), SLICE):
        grams, owners = subwords(words[start : start + SLICE])
        slices.append((grams.astype(np.uint16), owners.astype(np.int32), slice(start, start + SLICE)))
    counts = np.concatenate([np.bincount(owners, minlength=len(words[part])) for _, owners, part in slices])
    counts = np.maximum(counts, 1)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    layer, bias = rng.normal(0, 0.1, DIMENSIONS), 0.0
    seen_vectors, seen_layer, seen_bias = np.full(BUCKETS, 1e-6), np.full(DIMENSIONS, 1e-6), 1e-6
    lengths = np.array([len(d) for d in documents])
    for epoch in range(epochs):
        scores = vectors @ layer
        by_word = np.concatenate([np.bincount(owners, scores[grams], minlength=len(words[part])) for grams, owners, part in slices]) / counts
        spans, logits = [], np.empty(len(documents))
        for i, d in enumerate(documents):
            means = window_means(by_word[d])
            at = int(means.argmax())
            spans.append(d if epoch == 0 else d[at : at + WINDOW])
            logits[i] = by_word[d].mean() if epoch == 0 else means[at]
        share = np.where(labels == 1, TOXIC_WEIGHT / labels.sum(), (1 - TOXIC_WEIGHT) / (len(labels) - labels.sum()))
        error = (1 / (1 + np.exp(-np.clip(logits + bias, -30, 30))) - labels) * share
        width = lengths if epoch == 0 else np.full(len(documents), WINDOW)
        word_error = np.bincount(
            np.concatenate(spans), np.repeat(error / width, [len(s) for s in spans]), minlength=len(vocabulary)
        )
        word_error /= counts
        gram_error = sum(np.bincount(grams, word_error[part][owners], minlength=BUCKETS) for grams, owners, part in slices)
        layer_step = gram_error @ vectors
        vector_step = gram_error[:, None] * layer
        seen_vectors += (vector_step**2).mean(axis=1)
        seen_layer += layer_step**2
        seen_bias += error.sum() ** 2
        vectors -= rate * vector_step / np.sqrt(seen_vectors)[:, None]
        layer -= 0.1 * layer_step / np.sqrt(seen_layer)
        bias -= 0.1 * error.sum() / np.sqrt(seen_bias)
    return ToxicityModel(vectors @ layer, bias)


def fitted(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``training_rows`` labelled documents, taken in hash order, toxic ones up to one half.

    Labels without a document, documents without a label and null labels take no part; of repeated labels the
    toxic one counts. Without both kinds of label the model calls every text what the labels say (clean if none).
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen: dict[int, int] = {}
    for toxic in (1, 0):
        room = training_rows // 2 if toxic else training_rows - len(chosen)
        rows = known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(room).collect()
        chosen |= {r.doc_id: toxic for r in rows}
    spark = documents.sparkSession
    wanted = spark.createDataFrame(sorted(chosen.items()), "doc_id long, toxic int")
    rows = documents.select("doc_id", "text").join(F.broadcast(wanted), "doc_id").orderBy("doc_id", "text").collect()
    return train([r.text for r in rows], [r.toxic for r in rows])


def toxicity(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """A column with the toxicity of each text, 0 to 1; null and empty texts score as text without toxic words."""
    ship_package(spark)

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[bytes, float] = {}
        for texts in batches:
            scores = []
            for text in texts:
                words = words_of(text.as_py())
                if fresh := [*{w for w in words if w not in known}]:
                    if len(known) > CACHED_WORDS:
                        known.clear()
                        fresh = [*set(words)]
                    known.update(zip(fresh, model.word_scores(fresh).tolist()))
                scores.append(model.score(np.fromiter(map(known.__getitem__, words), float, len(words))))
            yield pa.array(scores, pa.float64())

    return F.arrow_udf(score_batches, "double")(text)
