"""Small document tables for the text operators, odd rows included."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size int, fp string"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes documents from (doc_id, text, source); the last columns clash with names used inside operators."""

    def make(rows):
        full = [(i, text, "en", source, len(text or ""), "kept", 7, "kept") for i, text, source in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make


ODD_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n ", "a"),
    (4, "word " * 30_000, "b"),
    (5, "ä" * 50_000, "b"),
    (None, "no id here at all", "c"),
    (None, "no id here at all", "c"),
    (7, "twice the same row", "c"),
    (7, "twice the same row", "c"),
    (7, "the same id with another text", None),
]


@pytest.fixture(scope="session")
def odd_documents(documents):
    return documents(ODD_ROWS)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents([])
