"""Each stage of the training-data pipeline, and the whole, on odd made-up rows."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.conftest import SCHEMA, STORY, odd_rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with invented insults in some, copies, an address, nulls, and columns that stages might use as names."""
    path = str(tmp_path_factory.mktemp("tables"))
    rows = odd_rows() + [(100 + i, f"note {i} about thing{i} zorkwit{'s' * (i % 2)} and more of it" if i % 4 == 0 else f"note {i} about thing{i} and more of it", "en", "a", 1, 0.0) for i in range(80)]
    rows += [(200, "write to someone@mail.example.com today", "en", "a", 1, 0.0), (None, "without an id", "en", "a", 1, 0.0), rows[0]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, int(i >= 100 and i % 4 == 0)) for i in [*range(1, 13), *range(100, 180)]], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_columns_and_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    clean = {i for i in range(100, 180) if i % 4}
    assert clean <= set(kept["toxicity"]) and len(set(kept["toxicity"]) & set(range(100, 180, 4))) < 4
    assert 1 in kept["near duplicates"] and not {2, 3} & set(kept["near duplicates"]) and clean <= set(kept["near duplicates"])
    assert None in kept["near duplicates"]
    assert kept["personal data"][200] == "write to [EMAIL] today" and kept["personal data"][1] == STORY


def test_pipeline_encodes_what_it_keeps(spark, folder):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = corpus_pipeline.run(spark, folder).collect()
    story = [r for r in rows if r.doc_id == 1]
    assert rows and story and not {r.doc_id for r in rows} & {2, 3}
    for row in story:
        ids = np.frombuffer(bytes(row.token_ids), "<u4").tolist()
        assert ids == library.encode(STORY, add_special_tokens=False).ids and row.n_tokens == len(ids)


def test_pipeline_without_documents(spark, tmp_path, folder):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
