import os

import duckdb
import pytest
from pyspark.sql import functions as F

from salonlens.llm import exact_dedup as ed
from tests.conftest import assert_same_rows, data_dirs, rows_of

TEXTS = ["Same Text", "same text", None, "", "SAME TEXT", "É", "é", "x" * 300_000, "X" * 300_000, "İ A", "İ a", " "]


def test_groups_of_odd_texts(make_docs):
    docs = make_docs(TEXTS, extra=["keep_id", "digest", "kept"])
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in ed.exact_duplicates(docs).collect()}
    assert got == {
        1: (5, 3, False), 2: (5, 3, False), 5: (5, 3, True), 3: (4, 2, False), 4: (4, 2, True),
        6: (6, 1, True), 7: (7, 1, True), 8: (9, 2, False), 9: (9, 2, True), 10: (11, 2, False),
        11: (11, 2, True), 12: (12, 1, True),
    }


def test_texts_of_one_digest_stay_apart(make_docs):
    weak = lambda body: F.lit("same")
    docs = make_docs(["a", "b", "A", "c"])
    got = {r.doc_id: r.keep_id for r in ed.exact_duplicates(docs, weak).collect()}
    assert got == {1: 3, 2: 2, 3: 3, 4: 4}


def test_dropping_copies_keeps_columns_and_one_row(spark, make_docs):
    docs = make_docs(["a b", "A b", "c", None], extra=["print", "copy"])
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long")).where("text = 'c'")
    left = ed.drop_exact_duplicates(docs.union(docs).union(nameless))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 3, 4]
    only_nameless = ed.drop_exact_duplicates(nameless.union(nameless))
    assert [(r.doc_id, r.text) for r in only_nameless.collect()] == [(None, "c")]


def test_empty_table(make_docs):
    none = make_docs(["a"]).where("false")
    assert ed.exact_duplicates(none).count() == 0
    assert ed.drop_exact_duplicates(none).count() == 0


@pytest.mark.parametrize("data_dir", data_dirs())
def test_matches_sql(spark, data_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS FROM read_parquet('{os.path.join(data_dir, 'documents.parquet')}')")
    expected = con.execute(ed.DOCUMENT_COPIES_SQL).fetchall()
    assert_same_rows(rows_of(ed.document_copies(spark, data_dir)), expected)
