"""Lexical search, n-gram join and whitening against plain versions, on made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import odd_rows
from tramclock.llm import lexical_search, ngram_join, queries, whitening


def plain_search(texts, items, k):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = {doc: Counter(words(text)) for doc, text in texts if words(text)}
    n, total, df = len(held), sum(c.total() for c in held.values()), Counter(w for c in held.values() for w in c)
    answers = set()
    for item, text in items:
        scores = []
        for doc, counts in held.items():
            m = 100 - 25 + 25 * counts.total() * n // total
            score = 0
            for word in words(text):
                if word in counts:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[word] + 1)))
                    score += weight * (1_000_000_000 * counts[word] // (1000 * counts[word] + 12 * m))
            if score > 0:
                scores.append((-score, doc))
        answers |= {(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k])}
    return answers


@pytest.mark.parametrize("block, slab", [(1 << 20, 1024), (700, 3)])
def test_search_by_words_equals_brute_force(spark, monkeypatch, block, slab):
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    monkeypatch.setattr(lexical_search, "SLAB", slab)
    draw = random.Random(7)
    vocabulary = ["The", "été", "Éa", "o'clock", "x_y", "東京", *(f"w{i}" for i in range(200))]
    zipf = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [(i, " ".join(draw.choices(vocabulary, zipf, k=draw.randrange(1, 60)))) for i in range(400)]
    texts += [(1000 + i, texts[5][1]) for i in range(60)] + [(row[0] + 2000, row[1]) for row in odd_rows()]
    items = [(i, " ".join(draw.choices(vocabulary, k=12))) for i in range(15)]
    items += [(50, texts[5][1]), (51, None), (52, ""), (53, "unheard-of"), (54, "the the the w1"), (55, "one")]
    index = lexical_search.indexed(spark.createDataFrame([*texts, (None, "w1 w2")], "doc_id long, text string"))
    found = lexical_search.search(index, spark.createDataFrame([*items, items[0]], "item_id long, text string"), 20)
    assert {tuple(r) for r in found.collect()} == plain_search(texts, items, 20)


def test_search_without_documents_or_queries(spark, documents, no_documents):
    asked = documents.select(F.col("doc_id").alias("item_id"), "text", F.lit("x").alias("word"))
    assert lexical_search.search(lexical_search.indexed(no_documents), asked, 5).count() == 0
    assert lexical_search.search(lexical_search.indexed(documents), asked.limit(0), 5).count() == 0


def plain_links(texts):
    sets = {}
    for doc, text in texts.items():
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    component = {d: d for d in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    return {d: (len(sets[d]), component[d]) for d in sets}


@pytest.mark.parametrize("block_bytes", [16 << 20, 4000])
def test_ngram_groups_equal_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(ngram_join, "BLOCK_BYTES", block_bytes)
    draw = random.Random(3)
    texts = {row[0]: row[1] for row in odd_rows()}
    for family in range(25):
        base = [f"w{draw.randrange(900)}" for _ in range(draw.choice([4, 9, 10, 12, 25, 60, 130, 400]))]
        for copy in range(8):
            edited = [*base]
            for _ in range(draw.randrange(0, 2 + len(base) // 60)):
                edited[draw.randrange(len(base))] = f"edit{draw.randrange(5)}"
            texts[100 + family * 10 + copy] = " ".join([*edited, *(["end"] * draw.randrange(2))])
    rows = spark.createDataFrame([*texts.items(), (None, "one two")], "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.linked_documents(rows).collect()}
    assert found.pop(None) == (1, None)
    assert found == plain_links(texts)


def test_ngram_groups_of_no_documents(spark, no_documents):
    assert ngram_join.linked_documents(no_documents).count() == 0


def test_similar_sets_always_meet():
    """Every pair at the threshold shares a key, whatever elements differ."""
    draw = np.random.default_rng(2)
    for _ in range(3000):
        union = int(draw.integers(1, 400))
        values = draw.integers(0, 1 << 63, union, np.uint64)
        apart = int(union * 0.1)
        mine = int(draw.integers(0, apart + 1))
        a, b = np.unique(values[: union - mine]), np.unique(np.concatenate([values[: union - apart], values[union - mine :]]))
        keys = []
        for found in (a, b):
            band = int(np.searchsorted(ngram_join.BANDS, len(found), "right")) - 1
            more = 100 * len(found) >= 90 * ngram_join.BANDS[band + 1]
            keys.append({int(k) for i in range(1 + more) for k in ngram_join.part_keys(found, band + i)})
        assert keys[0] & keys[1]


def test_spectrum_by_counts():
    draw = np.random.default_rng(1)
    for size in (1, 2, 9, 40):
        square = draw.standard_normal((size, size))
        square += square.T
        for shift in draw.standard_normal(5):
            assert whitening.eigenvalues_above(square, shift) == (np.linalg.eigvalsh(square) > shift).sum()
    turn, _ = np.linalg.qr(draw.standard_normal((7, 7)))
    values, vectors = whitening.leading_eigenpairs(turn @ np.diag([3.0, 3, 3, 2, 1, 0, 0]) @ turn.T, 6)
    assert np.allclose(values, [3, 3, 3, 2, 1]) and np.allclose(vectors.T @ vectors, np.eye(5))


def test_whitened_vectors(spark, tmp_path):
    draw = np.random.default_rng(5)
    data = (draw.standard_normal((300, 6)) * [1, 2, 3, 4, 5, 0]).tolist()
    odd = [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (903, [float("nan")] * 6), (904, [math.inf] * 6), (905, [1.0] * 5), (906, [1e300] * 6)]
    rows = spark.createDataFrame([*enumerate(data), *odd, (7, data[7])], "vec_id long, embedding array<double>")
    rows.write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitened_vectors(spark, str(tmp_path)).collect()
    whole = np.floor(64 * np.array([*data, data[7]])).astype(int) + 1_000_000
    n, sums = len(whole), whole.sum(0)
    values = np.linalg.eigvalsh(np.cov(whole.T, bias=True))[::-1]
    assert len(found) == 5 * n and {r.component for r in found} == {1, 2, 3, 4, 5}
    white = np.array([r.whitened for r in sorted(found, key=lambda r: (r.component, r.vec_id))]).reshape(5, n)
    assert np.abs(np.cov(white, bias=True) - np.eye(5)).max() < 1e-9
    for r in found:
        assert r.n == n and r.deviation == int(((n * whole[r.vec_id] - sums) ** 2).sum()) and r.identity_error < 1e-9
        assert math.isclose(r.explained, values[r.component - 1] / values.sum(), rel_tol=1e-9)
    rows.where("vec_id = 905").write.parquet(f"{tmp_path}/one/embeddings.parquet")
    assert queries.whitened_vectors(spark, f"{tmp_path}/one").count() == 0
    rows.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert queries.whitened_vectors(spark, f"{tmp_path}/none").count() == 0
