"""Runnable jobs on a folder of tables: each takes (spark, tables_dir) and returns one row per document, page or match."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tramclock.llm import (
    bpe, context_tree, fingerprints, html_text, lexical_search, mixing, near_duplicates, ngram_join, personal_data, sharding, toxicity,
    vector_search, whitening,
)

WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(folds: int) -> Column:
    """The document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def tokenised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text decoded from them."""
    encoded = bpe.encoded(spark, F.col("text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return table(spark, tables_dir, "documents").select("doc_id", encoded.alias("e")).select(
        "doc_id", (F.octet_length("e.token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("e.token_ids", 256).alias("ids_sha256"), F.sha2("e.decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, and the spans of entities and of terms that disclose them."""
    names = F.array(*map(F.lit, personal_data.KINDS))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")

    def count(rank: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")

    base = F.filter("spans", lambda s: s["rank"] < len(personal_data.PATTERNS))
    return personal_data.personal_data(table(spark, tables_dir, "documents")).select(
        "doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.PATTERNS)),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.main_text(table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector, in steps of 1/64."""
    vectors = table(spark, tables_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    whole = F.when(finite, F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))))
    return vector_search.top_k(vectors.select("vec_id", whole.alias("vector")), F.col("vec_id") % 20 == 0, 20)


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under word frequencies and under the context tree, one fold in five held out."""
    documents = table(spark, tables_dir, "documents")
    return context_tree.score_documents(documents.select("doc_id", "text", (fold(5) == 1).alias("held_out")))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, one fold in four held out from training."""
    documents, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = toxicity.fitted(documents, labels.where(fold(4) != 2))
    scored = documents.select("doc_id", (fold(4) == 2).alias("held_out"), toxicity.toxicity(spark, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def text_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose last quarter comes from the next one, with their likeness."""
    n = F.length("text")
    cut = F.floor(n / 4).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), n - cut), F.substr("next_text", F.lit(1), cut))
    rows = fingerprints.with_next(table(spark, tables_dir, "documents")).select("doc_id", n.cast("long").alias("n_chars"), "text", "next_text", edited.alias("edited"))
    marked = rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprints.fingerprint(F.col("text")).alias("fingerprint"),
        fingerprints.fingerprint(F.col("edited")).alias("edited_fingerprint"), fingerprints.fingerprint(F.col("next_text")).alias("next"),
    )
    own = F.col("fingerprint")
    return marked.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        fingerprints.likeness(own, F.col("edited_fingerprint")).alias("near_edited"), fingerprints.likeness(own, F.col("next")).alias("near_next"),
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix to target weights takes from every document."""
    documents = table(spark, tables_dir, "documents")
    mixed, sizes, targets = mixing.mixed_copies(documents, F.array("source"), word_count(F.col("text")))
    sources = spark.createDataFrame([(name, sizes[name], targets[name]) for name in sizes], "source string, source_size long, target double")
    source = F.from_json("pattern", "array<string>")[0]
    placed = mixed.withColumn("source", source).alias("m").join(F.broadcast(sources).alias("s"), F.expr("m.source <=> s.source"))
    return placed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and which document of each stays."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key")
    )
    return sharding.balanced_shards(rows, F.col("key"), F.col("size"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by its words."""
    index = lexical_search.indexed(table(spark, tables_dir, "documents"))
    return lexical_search.search(index, table(spark, tables_dir, "benchmark"), 20)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's coordinates along the 32 leading principal directions, each scaled to variance 1.

    Vectors count in steps of 1/64 from a common offset. Left out are vectors that are null, hold a null, a value that isn't
    finite or one beyond 2**53 steps, or differ in length from most. ``deviation`` is null where it exceeds a long.
    """
    steps = F.transform("embedding", lambda x: 64 * x.cast("double"))
    rows = table(spark, tables_dir, "embeddings").select("vec_id", steps.alias("steps"))
    rows = rows.where(F.forall("steps", lambda x: F.coalesce(F.abs(x) < 2.0**53, F.lit(False)))).where("size(steps) > 0")
    usual = rows.groupBy(F.size("steps").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size("steps") == (usual[0] if usual else 0))
    vectors = rows.select("vec_id", F.transform("steps", lambda x: F.floor(x) + 1_000_000).alias("vector"))
    model = whitening.fitted(vectors, 32)
    if not len(model.variances):
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        )
    sums, n = F.lit(model.sums.tolist()), F.lit(model.count).cast("long")
    away = F.zip_with("vector", sums, lambda x, s: F.try_subtract(F.try_multiply(x, n), s))
    squares = F.aggregate(away, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.lit((model.variances / model.total_variance).tolist())
    placed = vectors.select("vec_id", squares.alias("deviation"), F.posexplode(model.whitened(spark, F.col("vector"))).alias("at", "whitened"))
    return placed.select(
        "vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )


def ngram_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.linked_documents(table(spark, tables_dir, "documents"))
