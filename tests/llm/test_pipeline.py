import os

from corpus_pipeline import STAGES, run
from tests.conftest import data_root


def test_stages_keep_the_documents_columns(spark):
    data_dir = os.path.join(data_root(), "odd")
    docs = first = spark.read.parquet(f"{data_dir}/documents.parquet")
    counts = [docs.count()]
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, data_dir)
        assert docs.columns == first.columns and docs.dtypes == first.dtypes, name
        counts.append(docs.count())
    assert counts[0] > counts[1] >= counts[2] >= counts[3] == counts[4] > counts[0] // 2


def test_run(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    pieces = run(spark, data_dir)
    assert pieces.groupBy("sequence_id").sum("length").where("`sum(length)` = 4096").count() >= pieces.agg({"sequence_id": "max"}).first()[0]


def test_empty_table(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").where("false")
    for _, stage in STAGES:
        assert stage(spark, docs, data_dir).count() == 0
