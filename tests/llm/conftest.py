"""Small document tables, made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, key string, text_key long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A table of documents from (id, text) pairs, with extra columns whose names jobs use themselves."""
    def make(rows, lang="en", source=lambda i: f"s{(i or 0) % 5}"):
        return spark.createDataFrame([(i, t, lang, source(i), len(t or ""), 0.5, "k", 1) for i, t in rows], SCHEMA)
    return make
