"""Every column of the corpus jobs over a table folder, against plain versions, on a folder with odd rows."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.test_text_jobs import PLAIN, TOKENIZER, plain_spans
from tramclock.llm import mixing, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def rows(spark, folder):
    """Documents in order of their ids; ids that repeat come with all their texts."""
    return [(r.doc_id, r.text or "", r.source) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()]


def test_tokenised_documents(spark, folder, rows):
    library = Tokenizer.from_file(TOKENIZER)
    expected = Counter()
    for doc, text, _ in rows:
        ids = library.encode(text, add_special_tokens=False).ids
        expected[doc, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(library.decode(ids, skip_special_tokens=False))] += 1
    assert Counter(map(tuple, queries.tokenised_documents(spark, folder).collect())) == expected


def test_personal_data_spans(spark, folder, rows):
    kinds = [*PLAIN]
    expected = Counter()
    for doc, text, _ in rows:
        spans = plain_spans(text)
        counts = Counter(kinds[kind] for _, kind, _ in spans)
        expected[doc, *(counts[k] for k in kinds), sha(",".join(f"{kinds[kind]}:{start}:{end}" for start, kind, end in spans))] += 1
    found = queries.personal_data_spans(spark, folder).collect()
    assert Counter(tuple(r)[:6] for r in found) == expected
    for r in found:
        base = ",".join(s for s in r.spans.split(",") if s.split(":")[0] in kinds)
        assert sha(base) == r.base_sha256


def test_document_shards(spark, folder, rows):
    found = queries.document_shards(spark, folder).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == Counter((d, len(t.encode()) + 8, zlib.crc32(t.encode())) for d, t, _ in rows)
    slots, loads = defaultdict(list), Counter()
    for r in found:
        slots[r.shard].append(r.slot)
        loads[r.shard] += r["size"]
    assert {r.law for r in found} == {"bytes"} and {r.grown_shard for r in found} == {None} and set(slots) == set(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(len(t.encode()) for _, t, _ in rows) + 8
    assert max(loads.values()) - min(loads.values()) <= largest


def test_mixed_documents(spark, folder, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(WORD.findall(text))
    ordered = dict(sorted(sizes.items(), key=lambda item: (item[0] is None, item[0] or "")))
    targets = mixing.quotas(ordered)
    found = queries.mixed_documents(spark, folder).collect()
    assert Counter((r.doc_id, r["size"], r.source_size) for r in found) == Counter((d, len(WORD.findall(t)), sizes[s]) for d, t, s in rows)
    assert {round(r.target, 6) for r in found} == {round(targets[s], 6) for s in sizes}
    assert all(0 <= r.taken <= 3 * r["size"] for r in found) and abs(sum(targets.values()) - sizes.total()) < 1
    taken = Counter()
    for r in found:
        taken[r.target, r.source_size] += r.taken
    assert all(abs(words - target) <= 0.02 * target for (target, _), words in taken.items())


def test_text_fingerprints(spark, folder, rows):
    found = queries.text_fingerprints(spark, folder).collect()
    ids = Counter(d for d, *_ in rows)
    unique = [(d, t) for d, t, _ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)) if ids[d] == 1 and d is not None]
    by_id = {r.doc_id: r for r in found}
    prints, checked = defaultdict(set), 0
    order = sorted((d for d in ids if d is not None))
    texts = dict(unique)
    for doc, text in unique:
        row, after = by_id[doc], order[(order.index(doc) + 1) % len(order)]
        assert row.n_chars == len(text) and 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1
        prints[row.fingerprint].add(text)
        if after in texts and None not in ids:
            cut = len(text) // 4
            assert row.edited_sha256 == sha(text[: len(text) - cut] + texts[after][:cut])
            checked += 1
    assert len(found) == len(rows) and all(len(same) == 1 for same in prints.values()) and len(prints) == len(set(texts.values()))
    assert checked or None in ids


def test_nearest_vectors(spark, folder):
    vectors = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    clean = [(i, np.floor(64 * np.array(v, float))) for i, v in vectors if v is not None and None not in v and np.isfinite(np.array(v, float)).all()]
    ids, data = np.array([i for i, _ in clean]), np.array([v for _, v in clean])
    expected = set()
    for i in {i for i in ids if i % 20 == 0}:
        for vector in {tuple(v) for j, v in clean if j == i}:
            scores = data @ np.array(vector)
            best = sorted((-int(s), int(j)) for s, j in zip(scores, ids) if j != i)[:20]
            expected |= {(int(i), rank + 1, -s) for rank, (s, _) in enumerate(best)}
    counts = Counter(int(i) for i in ids)
    found = {(r.query_id, r["rank"], r.score) for r in queries.nearest_vectors(spark, folder).collect() if counts[r.query_id] == 1}
    assert found == {e for e in expected if counts[e[0]] == 1}
