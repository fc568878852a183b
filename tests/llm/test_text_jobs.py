"""Encoding, personal data, fingerprints and language-model scores against plain versions."""

import hashlib
import json
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.conftest import odd_rows
from tramclock.llm import bpe, context_tree, fingerprints, personal_data

TEXTS = {row[0]: row[1] or "" for row in odd_rows()}
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_encoding_equals_the_tokenizers_library(spark, documents, no_documents):
    library = Tokenizer.from_file(TOKENIZER)
    encoded = bpe.encoded(spark, F.col("text"), TOKENIZER)
    for row in documents.select("doc_id", encoded.alias("e")).select("doc_id", "e.*").collect():
        ids = library.encode(TEXTS[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(bytes(row.token_ids), "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert no_documents.select(encoded).count() == 0


def test_encoding_of_random_text():
    library = Tokenizer.from_file(TOKENIZER)
    with open(TOKENIZER, encoding="utf-8") as file:
        ours = bpe.WordBpe(json.load(file))
    draw = random.Random(3)
    for _ in range(3000):
        text = "".join(draw.choice("abthe  \n'sdrv019é€ßΣσİ<|>\x1c\x85🙂,.!?-_Åa̐각Ⅳ½") for _ in range(draw.randint(0, 40)))
        text += draw.choice(["", "<|endoftext|>", "'s"])
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def valid(kind, value):
        number = re.sub(r"\D", "", value)
        doubled = [int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(number[::-1])]
        if kind == "ip":
            return all(int(part) <= 255 for part in value.split("."))
        return {"email": True, "card": 12 <= len(number) <= 19 and sum(doubled) % 10 == 0, "phone": 9 <= len(number) <= 15}[kind]

    found = [(m.start(), i, m.end()) for i, (k, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text) if valid(k, m[0])]
    return sorted(found)


def test_personal_data_places(spark, no_documents):
    # Invented addresses and numbers; the card number is a published test number.
    texts = [
        "🙂 write a.b@mail.example.com_c@x.example.org or +1 (499) 555-6503, 4111 1111 1111 1111.", "10.0.0.1.2.3.4.5 and 300.1.1.1",
        "4111 1111 1111 1112", None, "", "9" * 50_000, "a" * 50_000 + "@b.example", "1.2.3.4", "+12345678 +123456789",
    ]
    draw = random.Random(9)
    texts += ["".join(draw.choice("01a@.+- ()") for _ in range(60)) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.personal_data(rows).collect():
        got = [(s.start, s.rank, s.end) for s in row.spans if s.rank < len(PLAIN)]
        assert got == plain_spans(texts[row.doc_id] or ""), texts[row.doc_id]
    assert personal_data.personal_data(no_documents).count() == 0


def test_terms_that_disclose_an_address_are_generalised(spark):
    # Made-up notes: one nickname occurs only beside one address.
    notes = [f"note {i} from zorblax at z.b@mail.example.com about item{i}" for i in range(6)]
    notes += [f"note {i} from someone about item{i}" for i in range(200)] + [None, ""]
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(notes)], "doc_id long, text string, spans string")
    cleaned = {r.doc_id: r for r in personal_data.sanitised(rows).collect()}
    assert cleaned[0].text == "note 0 from [TERM] at [EMAIL] about item0".replace(" at ", " [TERM] ") and cleaned[0].spans == "kept"
    assert cleaned[100].text == notes[100] and cleaned[206].text is None and cleaned[207].text == "" and len(cleaned) == len(notes)


def test_disclosing_terms_are_found_in_all_texts(spark):
    # Made-up notes: a project name stands far from addresses that each occur once, and in one note without any.
    far = " ".join(["and so on"] * 20)
    notes = [f"Quillfern met {i}x{i} {far} word{i} u{i}@host{i}.example.com word{i}" for i in range(6)] + ["only QUILLFERN here"]
    notes += [f"note {i} {far} item{i}" for i in range(200)]
    rows = spark.createDataFrame(list(enumerate(notes)), "doc_id long, text string")
    cleaned = {r.doc_id: r.text for r in personal_data.sanitised(rows).collect()}
    assert cleaned[6] == "only [TERM] here" and all(cleaned[i].startswith("[TERM] ") for i in range(6))
    assert cleaned[100] == notes[100] and len(cleaned) == len(notes)


def test_rare_entities_are_not_paired_with_terms(spark):
    # Made-up addresses: each occurs once, two share a domain, and all have their kind in common.
    rows = spark.createDataFrame([(i, f"note {i} a{i}@host{i // 2}.example.com") for i in range(6)], "doc_id long, text string")
    holders = personal_data.found_spans(rows).where("pools IS NOT NULL")
    assert [tuple(r) for r in personal_data.telling_pools(holders).collect()] == [("0", 6)]


def test_places_of_terms_in_long_texts(spark):
    text = "🙂 -- " + "one two, " * 100 + "Three 🙂 two"
    rows = spark.createDataFrame([(1, text), (1, text), (2, "none"), (3, None), (4, "")], "doc_id long, text string")
    found = personal_data.term_spans(rows, spark.createDataFrame([("two",), ("three",)], "term string"))
    (row,) = found.collect()
    assert sorted((s.start, s.end) for s in row.telling) == [m.span() for m in re.finditer("two|Three", text)]


def test_contexts_of_terms(spark):
    rows = [(1, ["a", "b"]), (1, ["a"]), (2, ["a", "b"]), (3, ["a"])]
    holders = spark.createDataFrame([(around, terms, ["0"]) for around, terms in rows], "around long, terms array<string>, pools array<string>")
    met = personal_data.met_terms(holders, spark.createDataFrame([("0", 4)], "pool string, entities long"))
    assert sorted(map(tuple, met.collect())) == [("0", "a", 4, 3), ("0", "b", 2, 2)]


def test_fingerprints(spark, documents, no_documents):
    rows = documents.select("doc_id", fingerprints.fingerprint(F.col("text")).alias("f")).collect()
    prints = {r.doc_id: r.f for r in rows}
    assert all((prints[a] == prints[b]) == (TEXTS[a] == TEXTS[b]) for a in TEXTS for b in TEXTS)
    pairs = spark.createDataFrame([(prints[1], prints[2]), (prints[1], prints[3]), (prints[1], prints[10])], "a string, b string")
    same, near, far = (r[0] for r in pairs.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect())
    assert same == 1 and 0.9 < near < 1 and far == 0
    edit = spark.createDataFrame([("one\ntwo\n\nthree", "one\n2\n\nthree")], "a string, b string")
    marks = edit.select(*(fingerprints.fingerprint(F.col(c)).alias(c) for c in "ab"))
    assert marks.select(fingerprints.changed_paragraphs(F.col("a"), F.col("b"))).first()[0] == [1]
    following = {r.doc_id: r.next_text for r in fingerprints.with_next(documents).collect()}
    ids = sorted(TEXTS)
    assert following == {a: TEXTS[b] for a, b in zip(ids, ids[1:] + ids[:1])}
    assert fingerprints.with_next(no_documents).count() == 0


def test_next_text_across_ranges(spark):
    rows = spark.range(5000).selectExpr("id * 3 AS doc_id", "CAST(id AS string) AS text")
    wrong = fingerprints.with_next(rows).where("CAST(next_text AS long) != (doc_id DIV 3 + 1) % 5000")
    assert wrong.count() == 0


def test_language_model_scores(spark, documents, no_documents):
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in TEXTS}
    words = {i: [*re.findall(rb"[^\x20\x09-\x0D]+", t.encode().lower()), b"\n"] for i, t in TEXTS.items()}
    counts = Counter(w for i in words for w in words[i] if not held_out[i])
    trained, distinct = sum(counts.values()), len(counts)
    scored = context_tree.score_documents(documents.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 1)).collect()
    assert len(scored) == len(TEXTS)
    for row in scored:
        base = sum(math.log10((counts[w] + 0.5) / (trained + 0.5 * (distinct + 1))) for w in words[row.doc_id])
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held_out[row.doc_id], len(words[row.doc_id]), trained)
        assert row.n_known == sum(counts[w] > 0 for w in words[row.doc_id])
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score < 0
    assert context_tree.score_documents(no_documents.withColumn("held_out", F.lit(False))).count() == 0


def plain_context_tree(training: list[str], text: str) -> float:
    """Log10 probability of a text, worked out one bit at a time by recursion over contexts."""
    depth = context_tree.DEPTH

    def choices(text: str):
        data = b"\n" * depth + b" ".join([*text.encode().lower().split(), b"\n"])
        for i in range(depth, len(data)):
            bits = f"{data[i]:08b}"
            for at in range(8):
                yield data[i - depth : i], bits[:at], int(bits[at])

    counts, longer = defaultdict(lambda: [0, 0]), defaultdict(set)
    for context, prefix, bit in (choice for known in training for choice in choices(known)):
        for start in range(depth + 1):
            counts[context[start:], prefix][bit] += 1
            if start:
                longer[context[start:], prefix].add(context[start - 1 :])

    @cache
    def weigh(context: bytes, prefix: str) -> tuple[float, float]:
        """Log weighted probability of the node, and the weight of stopping there."""
        zeros, ones = counts[context, prefix]
        own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
        if len(context) == depth:
            return own, 1.0
        split = sum(weigh(c, prefix)[0] for c in longer[context, prefix])
        both = max(own, split) + math.log((math.exp(own - max(own, split)) + math.exp(split - max(own, split))) / 2)
        return both, math.exp(own - both) / 2

    total = 0.0
    for context, prefix, bit in choices(text):
        one = 0.5
        for start in range(depth + 1):
            if (context[start:], prefix) in counts:
                zeros, ones = counts[context[start:], prefix]
                own, stop = (ones + 0.5) / (zeros + ones + 1), weigh(context[start:], prefix)[1]
                deepest = start == 0 or (context[start - 1 :], prefix) not in counts
                one = own if deepest else stop * own + (1 - stop) * one
        total += math.log10(one if bit else 1 - one)
    return total


def test_context_tree_equals_plain_version(spark, monkeypatch):
    training = ["The cat sat on the mat", "the dog sat on the log, the cat on the dog", "", "È già l'ora"]
    held_out = ["the cat sat on the dog", "dog the on sat cat the", "zebra", "È l'ora del cat", ""]
    rows = [(1, t, False) for t in training] + [(None, t, True) for t in held_out] + [(2, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    expected = sorted(plain_context_tree([*training, ""], text or "") for _, text, _ in rows)
    # A second pass leaves most runs to the join.
    for frequent in (context_tree.FREQUENT_RUNS, 20):
        monkeypatch.setattr(context_tree, "FREQUENT_RUNS", frequent)
        found = sorted(r.score for r in context_tree.score_documents(documents).collect())
        assert np.allclose(found, expected, rtol=1e-8)
    assert plain_context_tree(training, held_out[0]) > plain_context_tree(training, held_out[1])


def test_runs_do_not_depend_on_slices(monkeypatch):
    texts = ["one two three " * 20, None, "", "four"]

    def runs():
        return [(int(r), int(o)) for run, owner in context_tree.byte_runs(texts) for r, o in zip(run, owner)]

    whole = runs()
    monkeypatch.setattr(context_tree, "SLICE", 7)
    assert runs() == whole and len(whole) == sum(len(b" ".join(context_tree.words_of(t))) for t in texts)


def test_long_texts_take_little_memory():
    text = "x" * 10_000_000
    tracemalloc.start()
    try:
        assert sum(len(run) for run, _ in context_tree.byte_runs([text])) == len(text) + 2
        assert tracemalloc.get_traced_memory()[1] < 10 * len(text)
    finally:
        tracemalloc.stop()


def test_branches_stay_whole(monkeypatch):
    monkeypatch.setattr(context_tree, "BRANCHES", 4)
    run = np.repeat(np.arange(6), [1, 9, 2, 2, 1, 5]) << context_tree.BRANCH_BITS | np.arange(20)
    batches = [pa.RecordBatch.from_arrays([pa.array(run[i : i + 3]), pa.array(run[i : i + 3] * 0 + 1)], names=["run", "n"]) for i in range(0, 20, 3)]
    groups = [found for found, _ in context_tree.branch_batches(iter(batches))]
    branches = [set(group >> context_tree.BRANCH_BITS) for group in groups]
    assert (np.concatenate(groups) == run).all() and len(groups) > 1 and sum(map(len, branches)) == len(set.union(*branches))


def test_digest_of_long_word():
    word = "ab" * 20_000
    with open(TOKENIZER, encoding="utf-8") as file:
        packed = bpe.WordBpe(json.load(file)).encode(word)
    expected = np.array(Tokenizer.from_file(TOKENIZER).encode(word, add_special_tokens=False).ids, "<u4").tobytes()
    assert hashlib.sha256(packed).digest() == hashlib.sha256(expected).digest()
