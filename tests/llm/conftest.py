"""Small documents for the corpus operators, odd rows among them."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, row long, id string, kept string, n int, document string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text, lang, source); the further columns have names that operators use inside."""

    def make(rows):
        full = [(i, text, lang, source, len(text or ""), 1, "x", "y", 2, "z") for i, text, lang, source in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Null ids, texts and sources, texts without words, repeated rows, and very long texts, one of them unbroken."""
    text = "one two three four five six seven eight nine ten eleven twelve thirteen"
    return make_docs([
        (1, text, "en", "a"), (1, text, "en", "a"), (2, None, None, None), (3, "", "en", "b"), (4, " \n\t ", None, "b"),
        (None, text, "en", "c"), (5, "été " * 3 + "x" * 40_000 + " déjà vu" * 4_000, "fr", None), (6, "a", "en", "a"), (7, "!?", "en", "a"),
        (8, "-" * 30_000 + " " + "Ab9/" * 20_000, None, "c"),
    ])
