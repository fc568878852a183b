"""Small made-up documents with the odd rows that every corpus job must take."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"
STORY = " ".join(f"word{i} follows word{i + 1}." for i in range(40))


def odd_rows():
    """Null and empty texts, white space alone, copies, near copies, a very long word and text, null columns."""
    return [
        (1, STORY, "en", "a", 1, 0.5), (2, STORY, "en", "b", 1, None), (3, STORY + " one more end", None, None, None, 0.0),
        (4, None, None, None, None, None), (5, "", "en", "a", 0, 1.0), (6, " \n\t ", "en", "a", 4, 1.0),
        (7, "x" * 30_000, "en", "b", 1, 1.0), (8, "été Œuvre 東京 🙂 don't\n\nnew  section", "fr", "c", 1, 1.0),
        (9, "one two", "en", "c", 7, 1.0), (10, " ".join(f"tok{i * 7919 % 1009}" for i in range(20_000)), "en", "a", 1, 1.0),
        (12, "one two", "en", "c", 7, 1.0),
    ]


@pytest.fixture(scope="session")
def documents(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
