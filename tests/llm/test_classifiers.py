import os

import numpy as np
import pytest

from salonlens.llm import quality, toxicity
from tests.conftest import data_root

LABELS = "doc_id long, quality int, toxic int"


def auc(rows, label):
    """The chance that a row of class 1 scores above one of class 0."""
    rows = sorted(rows, key=lambda r: r.score)
    hits = [i for i, r in enumerate(rows) if r[label] == 1]
    return (np.mean(hits) - (len(hits) - 1) / 2) / (len(rows) - len(hits))


@pytest.mark.parametrize("job, label, least", [(toxicity.toxic_documents, "toxic", 0.9), (quality.good_documents, "quality", 0.95)])
def test_held_out_documents(spark, job, label, least):
    data_dir = os.path.join(data_root(), "sf0.1")
    found = job(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = found.join(labels, "doc_id").where("held_out").collect()
    assert auc(rows, label) > least
    assert found.where("score is null or score < 0 or score > 1").count() == 0
    assert found.count() == spark.read.parquet(f"{data_dir}/documents.parquet").count()


@pytest.fixture
def small(spark, make_docs):
    """Made-up texts of two kinds, with odd ones among them."""
    bad = [f"you zorgling number {i} and more words" for i in range(40)]
    fine = [f"a kind sentence number {i} and more words" for i in range(40)]
    docs = make_docs(bad + fine + [None, "", " ", "zorglings!", "x" * 100_000, "word " * 30_000], extra=["score", "stats", "label"])
    labels = spark.createDataFrame([(i, int(i > 40), int(i <= 40)) for i in range(1, 81)] + [(81, None, None), (None, 1, 1)], LABELS)
    return docs, labels


def test_misspelt_words_are_toxic(small):
    docs, labels = small
    left = toxicity.drop_toxic(docs, labels)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} >= set(range(41, 81)) | {81, 82, 83}
    assert not {r.doc_id for r in left.collect()} & {*range(1, 41), 84}


def test_quality_of_odd_texts(small):
    docs, labels = small
    stats = quality.described(docs)
    rows = quality.scored(stats, quality.fitted(stats, labels)).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)


def test_without_labels_or_rows(spark, small):
    docs, labels = small
    none = labels.where("false")
    model = toxicity.fitted(docs, none)
    assert {round(r.score, 6) for r in toxicity.scored(docs.select("doc_id", "text"), model).collect()} == {0.0}
    stats = quality.described(docs)
    assert {r.score for r in quality.scored(stats, quality.fitted(stats, none)).collect()} == {0.0}
    empty = docs.where("false")
    assert toxicity.drop_toxic(empty, labels).count() == 0
    stats = quality.described(empty)
    assert quality.scored(stats, quality.fitted(stats, labels)).count() == 0


def test_isotonic_pools_falling_neighbours():
    ends, chances = quality.isotonic(np.arange(4.0), np.array([0, 3, 1, 4]), np.full(4, 4))
    assert ends.tolist() == [0, 0, 1, 2, 3, 3] and np.all(np.diff(chances) >= 0)
    assert chances[2] == pytest.approx(4.5 / 9)


