"""Turn raw documents into a tokenised training mix: filter, de-duplicate, sanitise, mix and encode.

Each stage takes the documents that the one before kept, written as Parquet in between, so that a lost executor or a
failed stage repeats no earlier work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramclock.llm import bpe, mixing, near_duplicates, personal_data, toxicity
from tramclock.llm.queries import table, word_count
from tramclock.llm.scratch import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the labelled ones doesn't call toxic."""
    model = toxicity.fitted(docs, table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(spark, F.col("text"), model) < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and terms that disclose it generalised."""
    return personal_data.sanitised(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions of the mix: some more than once, some not at all."""
    return mixing.mixed(docs, F.array("source"), word_count(F.col("text")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed as little-endian 32-bit integers, in place of its text."""
    encoded = bpe.token_ids(spark, F.col("text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = docs.select("doc_id", "lang", "source", encoded.alias("token_ids"))
    return ids.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", remove_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
