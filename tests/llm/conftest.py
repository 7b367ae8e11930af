"""Small document tables for the corpus operators; all texts are made up for the tests."""

from __future__ import annotations

import pytest

ODD_ROWS = [
    (1, "the quick brown fox jumps over the lazy dog " * 3, "en", "a"),
    (1, "the quick brown fox jumps over the lazy dog " * 3, "en", "a"),
    (2, None, None, None),
    (3, "", "en", "b"),
    (4, " \n\t ", None, "b"),
    (None, "eine kleine Geschichte über den müden Hund", "de", None),
    (5, "x" * 300_000, "en", "c"),
    (6, "word " * 60_000, "en", "c"),
    (7, "eine kleine Geschichte über den müden Hund", "de", "a"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and very long texts, repeated rows, and columns that clash with results."""
    schema = "doc_id long, text string, lang string, source string"
    docs = spark.createDataFrame(ODD_ROWS, schema)
    for name in ("size", "shard", "score", "near", "copies", "target", "range", "label", "bucket"):
        docs = docs.selectExpr("*", f"'kept' AS {name}")
    return docs


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
