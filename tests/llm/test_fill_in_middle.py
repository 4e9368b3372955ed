import hashlib
import re

import pyarrow as pa
import pytest

from salonlens.llm import fill_in_middle as fim
from salonlens.llm.store import table
from tests.conftest import data_dirs

# Odd spellings made up for the test.
TEXTS = [
    None, "", "a", "ab", " ", "\n\n  x", "naïve café 漢字 🙂🙂", "has <P> in it", "<S>", "<M", "<<<P", "P><S M>",
    "<" * 40, "S>" * 30, "é ‍\x00 end", "tab\tand\r\nlines   wide",
] + [f"text number {i} < of > many <S words" for i in range(60)]


def by_hand(doc_id, text):
    text = text or ""
    key = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(key[i : i + 8], 16) for i in (0, 8, 16, 24)]
    n = len(text)
    if not n or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def check(docs):
    got = fim.fill_in_middle(docs)
    got = got.withColumn("restored", fim.restored(got.output, got.form)).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(got) == docs.count()
    for row in got:
        assert tuple(row)[1:6] == by_hand(row.doc_id, texts[row.doc_id])
        assert row.restored == (texts[row.doc_id] or "")
    return {r.form for r in got}


def test_odd_texts(make_docs):
    assert check(make_docs(TEXTS, extra=["output", "h1"])) == {"plain", "psm", "spm"}


def test_a_long_text_passes_in_windows(monkeypatch):
    monkeypatch.setattr(fim, "WINDOW_BYTES", 50)
    text = "wörd  and \n more " * 40 + "x" * 300 + " é" * 60
    for draw in range(0, len(text), 29):
        batch = pa.RecordBatch.from_pylist([{"doc_id": 1, "text": text, "h1": draw, "h2": 7 * draw, "h3": 0, "h4": draw}])
        (row,) = next(fim._turned([batch], 90, 20)).to_pylist()
        a, b = sorted((draw, 7 * draw % (len(text) + 1)))
        parts = {"P": text[:a], "S": text[b:], "M": text[a:b]}
        order = "SPM" if draw % 100 < 20 else "PSM"
        assert row["output"] == "".join(f"<{p}>{parts[p]}" for p in order)


def test_no_rows_no_ids_and_repeated_rows(spark, make_docs):
    assert fim.fill_in_middle(make_docs(["a"]).where("false")).count() == 0
    docs = spark.createDataFrame([(None, "some words here"), (5, "twice"), (5, "twice")], "doc_id long, text string")
    check(docs)


@pytest.mark.parametrize("data_dir", data_dirs())
def test_documents(spark, data_dir):
    texts = {r.doc_id: r.text or "" for r in table(spark, data_dir, "documents").collect()}
    for row in fim.turned_documents(spark, data_dir).collect():
        n, form, a, b, output = by_hand(row.doc_id, texts[row.doc_id])
        sha = [hashlib.sha256(t.encode()).hexdigest() for t in (output, texts[row.doc_id])]
        assert tuple(row)[1:] == (n, form, a, b, *sha)
