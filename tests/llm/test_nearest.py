import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from salonlens.llm import nearest as nn
from tests.conftest import assert_same_rows, data_dirs, rows_of


def by_force(rows, k, scale):
    whole = {i: np.floor(scale * np.array(v)) for i, v in rows}
    found = []
    for q in (i for i in whole if i % 5 == 0):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:k]
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return found


@pytest.mark.parametrize("k", [1, 4, 100])
def test_odd_vectors(spark, monkeypatch, k):
    monkeypatch.setattr(nn, "BLOCK_VECTORS", 16)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 6)) * 3
    good = [(i, (centres[i % 4] + rng.normal(size=6) * 0.1).tolist()) for i in range(60)]
    good += [(100 + i, [1.0] + [0.0] * 5) for i in range(30)] + [(200, [0.0] * 6)]
    bad = [(300, None), (305, []), (310, [1.0, None] * 3), (315, [float("nan")] * 6), (320, [float("inf")] * 6), (None, [1.0] * 6)]
    vectors = spark.createDataFrame([(*r, "clash") for r in good + bad], "vec_id long, vector array<double>, pivot string")
    got = nn.nearest(vectors, F.col("vec_id") % 5 == 0, k, scale=8.0, pivots=5)
    assert_same_rows(rows_of(got), by_force(good, k, 8.0))


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<float>")
    assert nn.nearest(none, F.lit(True)).count() == 0


@pytest.mark.parametrize("data_dir", data_dirs())
def test_matches_sql(spark, data_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW embeddings AS FROM read_parquet('{os.path.join(data_dir, 'embeddings.parquet')}')")
    assert_same_rows(rows_of(nn.nearest_embeddings(spark, data_dir)), con.execute(nn.NEAREST_EMBEDDINGS_SQL).fetchall())
