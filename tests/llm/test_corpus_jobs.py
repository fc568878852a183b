"""Search, de-duplication, mixing, sharding, page texts and toxicity on small made-up rows."""

import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tests.llm.conftest import odd_rows
from tramclock.llm import html_text, mixing, near_duplicates, sharding, toxicity, vector_search
from tramclock.llm.components import connected_components


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.integers(-20, 20, (400, 12))
    vectors[50:150] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [1, None]), (1002, [500] * 12)]
    found = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 20 == 0, 5)
    ids, data = [*range(400), 1002], np.vstack([vectors, [[500] * 12]])
    expected = set()
    for i in range(0, 400, 20):
        scores = data @ data[i]
        best = sorted((-int(s), j) for s, j in zip(scores, ids) if j != i)[:5]
        expected |= {(i, rank + 1, j, -s) for rank, (s, j) in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == expected
    large = [(0, [1 << 40, 1]), (20, [-9, 3]), (21, [7, 1 << 35])]
    found = vector_search.top_k(spark.createDataFrame(large, "vec_id long, vector array<long>"), F.col("vec_id") == 0, 5)
    assert {tuple(r) for r in found.collect()} == {(0, 1, 21, (7 << 40) + (1 << 35)), (0, 2, 20, 3 - (9 << 40))}
    few = vector_search.top_k(spark.createDataFrame(rows[:3], "vec_id long, vector array<long>"), F.col("vec_id") == 0, 5)
    assert few.count() == 2
    assert vector_search.top_k(spark.createDataFrame([], "vec_id long, vector array<long>"), F.lit(True), 5).count() == 0


def plain_groups(texts):
    sets = {}
    for doc, text in texts.items():
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    return {d: (len(sets[d]), component[d], component[d] == d) for d in sets}


def test_near_duplicates_equal_brute_force(spark, documents, no_documents, monkeypatch):
    draw = random.Random(4)
    base = [f"w{draw.randrange(500)}" for _ in range(120)]
    texts = {row[0]: row[1] for row in odd_rows()}
    for i in range(60):
        edited = [*base]
        for _ in range(draw.randrange(1, 7)):
            edited[draw.randrange(120)] = "edited"
        texts[100 + i] = " ".join(edited)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    expected = plain_groups(texts)
    for block in (near_duplicates.BLOCK, 16):
        monkeypatch.setattr(near_duplicates, "BLOCK", block)
        monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 1 << 24 if block > 16 else 4000)
        found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(rows).collect()}
        assert found == expected
    kept = near_duplicates.without_near_duplicates(documents.union(documents))
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6, 7, 8, 9, 10]
    assert near_duplicates.near_duplicates(no_documents).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 140), 100)}


def test_mix_meets_its_targets(spark, documents, no_documents):
    draw = random.Random(2)
    rows = [(i, draw.choice("aabbbbbbcd"), draw.randrange(1, 400)) for i in range(1500)] + [(5000, None, 50), (5001, "a", 0)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, size long")
    taken, sizes, targets = mixing.mixed_copies(frame, F.array("source"), F.col("size"))
    words, copies = Counter(), {r.doc_id: r.copies for r in taken.collect()}
    for doc, source, size in rows:
        words[source] += copies[doc] * size
    assert max(copies.values()) <= 3 and copies[5001] == 0 and len(copies) == len(rows)
    assert all(abs(words[s] - targets[s]) <= 0.005 * targets[s] for s in targets if s)
    assert targets[None] == 3 * 50 or abs(words[None] - targets[None]) <= 50
    again = mixing.mixed_copies(frame, F.array("source"), F.col("size"))[0]
    assert {r.doc_id: r.copies for r in again.collect()} == copies
    assert mixing.mixed(no_documents, F.array("source"), F.lit(1)).count() == 0
    assert mixing.mixed(documents, F.array("source"), F.length("text")).columns == documents.columns


def test_quotas_and_flow():
    assert mixing.quotas({"a": 100, "b": 100, "c": 100}) == {"a": 187.5, "b": 75.0, "c": 37.5}
    assert mixing.quotas({"a": 10, "b": 500}) == {"a": 30.0, "b": 480.0}
    # Text shared by both sources goes where the other text can't: nothing is repeated.
    assert mixing.min_cost_flow({"a": (50, ["a"]), "ab": (50, ["a", "b"])}, {"a": 50, "b": 50}) == {"a": 50, "ab": 50}


def test_shards_are_even_and_keep_groups(spark, documents, no_documents):
    draw = random.Random(6)
    rows = [(i, draw.randrange(300), draw.randrange(8, 2000), "old") for i in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, key long, size long, shard string")
    placed = sharding.balanced_shards(frame, F.col("key"), F.col("size"), 6).collect()
    loads, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in placed:
        loads[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        homes[r.key].add(r.shard)
    assert len(placed) == 3000 and max(loads.values()) < 1.02 * min(loads.values()) and all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.balanced_shards(documents, F.col("text"), F.lit(1), 3).count() == documents.count()
    assert sharding.balanced_shards(no_documents, F.col("text"), F.lit(1), 3).count() == 0


def test_page_text(spark):
    # Made-up pages: the last twelve share a notice that nothing but its return on every page gives away.
    page = (
        '<html><head><title>T</title><script>var a="</p>";</script></head><body><nav>menu</nav><header>top</header><div class="side-bar ad">buy'
        '</div><article><h1>A &amp; B</h1><p>one <b>bo</b>ld\n two<p>three&nbsp;four<br>five<form>ask</form><div id="comments">nice</div></article><footer>end</footer>'
    )
    rows = [(1, "http://a.example/1", page, "x"), (2, None, None, None), (3, "nonsense", "", "x"), (4, "http://b.example/", "plain <i>te</i>xt", "x")]
    rows += [(10 + i, "http://c.example/", f"<body><div><p>story {i} tells of {i * 7}</p></div><section><p>Open daily</p></section>", "x") for i in range(12)]
    found = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert found[1] == "A & B one bold two three four five" and found[2] == found[3] == "" and found[4] == "plain text"
    assert found[12] == "story 2 tells of 14"
    assert html_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_boilerplate_inside_the_article(spark):
    # Made-up pages: each article holds the same two notices, and one article stands at twelve addresses.
    def page(story):
        return f"<body><main><h1>{story}</h1><p>{story} goes on</p><p>Ring us today</p><div class=box>Open daily</div></main></body>"

    stories = [f"story {i}" for i in range(12)] + ["copied"] * 12
    rows = [(i, "http://d.example/", page(story)) for i, story in enumerate(stories)]
    found = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"{story} {story} goes on" for i, story in enumerate(stories)}


def test_page_text_survives_names_and_open_heads():
    # Made-up pages.
    assert html_text.Page('<body class="has-sidebar"><article class="social related">text</article>').text(set()) == "text"
    assert html_text.Page("<html><head><title>T</title><body><p>text").text(set()) == "text"
    assert html_text.Page("<head><title>T</title><p>text").text(set()) == "text"
    assert html_text.Page("<article>teaser</article><div>the real text of this page</div>").text(set()) == "teaser the real text of this page"


def test_elements_without_end_tags():
    # Made-up pages: long and deep ones must take neither much time nor memory.
    page = html_text.Page("<ul class=a><li>one<ul><li>two<li>three</ul><li>four</ul><dl><dt>a<dd>b<dt>c</dl><table><tr><td>x<td>y<tr><td>z</table>")
    assert page.text(set()) == "one two three four a b c x y z"
    assert {path for path, *_, data in page.pieces if data == "four"} == {"/ul.a/li"}
    assert {path for path, *_, data in page.pieces if data in "xyz"} == {"/table/tr/td"}
    long_list = "<body><ul>" + "".join(f"<li>item {i}" for i in range(20_000))
    assert len(html_text.style_nodes(long_list)) < 100_000
    deep = "<div>deep " * 20_000 + "<p>end"
    assert html_text.Page(deep).text(set()).endswith("deep end") and len(html_text.style_nodes(deep)) < 200


def test_toxicity_on_unseen_spellings(spark, documents):
    # Invented insults and neutral words stand in for real ones.
    draw = random.Random(8)
    neutral = [f"{draw.choice('bcdfgl')}{draw.choice('aeiou')}{draw.choice('mnrst')}{draw.choice('aeiou')}{i % 90}" for i in range(400)]
    texts = []
    for i in range(600):
        words = draw.choices(neutral, k=60)
        if i % 4 == 0:
            words[draw.randrange(60)] = draw.choice(["zorkwit", "zorkwits", "plimhead", "plimheaded"])
        texts.append((i, " ".join(words), int(i % 4 == 0)))
    model = toxicity.train([t for i, t, _ in texts if i < 400], [y for i, _, y in texts if i < 400])
    rows = spark.createDataFrame(texts[400:], "doc_id long, text string, toxic int")
    scored = rows.withColumn("score", toxicity.toxicity(spark, F.col("text"), model)).collect()
    assert np.mean([(r.score >= toxicity.THRESHOLD) == r.toxic for r in scored]) > 0.95
    odd = documents.select(toxicity.toxicity(spark, F.col("text"), model).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in odd)
    misspelt = spark.createDataFrame([(" ".join(neutral[:50]) + " zorkkwit",)], "text string")
    assert misspelt.select(toxicity.toxicity(spark, F.col("text"), model)).first()[0] >= toxicity.THRESHOLD
    unlabelled = toxicity.fitted(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert documents.where(toxicity.toxicity(spark, F.col("text"), unlabelled) >= toxicity.THRESHOLD).count() == 0
