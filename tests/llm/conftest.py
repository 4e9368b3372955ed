"""Rows that are awkward on purpose; all of them are made up for the tests."""

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, first_id=1, extra=None):
        rows = [(first_id + i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)]
        docs = spark.createDataFrame(rows, DOCS)
        for name in extra or []:
            docs = docs.selectExpr("*", f"'clash' as {name}")
        return docs

    return make
