import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from salonlens.llm import hard_negatives as hn
from tests.conftest import assert_same_rows, data_dirs, rows_of


@pytest.mark.parametrize(("axes", "bits"), [(2, 5), (3, 3), (4, 2)])
def test_hilbert_curve_visits_neighbours(axes, bits):
    grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), -1).reshape(-1, axes)
    keys = hn.hilbert_keys(grid, bits)
    assert sorted(keys) == list(range(len(grid)))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def by_force(rows, positives, negatives, lowest, highest, scale):
    whole = {i: (label, np.floor(scale * np.array(v))) for i, label, v in rows}
    found = []
    for a, (label, vector) in whole.items():
        if a % 5:
            continue
        scores = sorted((-int(vector @ v), i, lab == label) for i, (lab, v) in whole.items() if i != a)
        for p, positive, _ in [s for s in scores if s[2]][:positives]:
            near = [(i, -s) for s, i, same in scores if not same and lowest * -p <= 100 * -s <= highest * -p][:negatives]
            found += [(a, positive, rank, i, -p, s) for rank, (i, s) in enumerate(near, 1)]
    return found


@pytest.mark.parametrize(("positives", "negatives", "lowest", "highest"), [(1, 1, 80, 100), (3, 4, 33, 97), (9, 200, 0, 250)])
def test_odd_vectors(spark, monkeypatch, positives, negatives, lowest, highest):
    for name, most in [("BLOCK_VECTORS", 7), ("BLOCK_WINDOWS", 5), ("GROUP_BLOCKS", 3)]:
        monkeypatch.setattr(hn, name, most)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 6)) * 3
    good = [(i, int(rng.integers(3)), (centres[i % 4] + rng.normal(size=6) * 0.3).tolist()) for i in range(60)]
    good += [(100 + i, i % 2, [1.0] + [0.0] * 5) for i in range(20)] + [(200, 9, [0.0] * 6), (205, 1, [-2.0] * 6)]
    bad = [(300, 1, None), (310, 1, [1.0, None] * 3), (315, 1, [float("nan")] * 6), (320, 1, [float("inf")] * 6),
           (None, 1, [1.0] * 6), (325, None, [1.0] * 6)]
    again = [good[5], (5, 99, [9.0] * 6)]
    rows = [(*r, "clash") for r in good + bad + again]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, vector array<double>, place string")
    got = hn.mine(vectors, F.col("vec_id") % 5 == 0, positives, negatives, lowest, highest, scale=8.0)
    assert_same_rows(rows_of(got), by_force(good, positives, negatives, lowest, highest, 8.0))


def test_bounds_skip_far_blocks():
    rng = np.random.default_rng(1)
    near, far = rng.normal(5, 0.1, (50, 8)), rng.normal(-5, 0.1, (50, 8))
    zones = [{"least": m.min(0).tobytes(), "greatest": m.max(0).tobytes(), "label": None, "block": i} for i, m in enumerate([near, far])]
    numbers = {f"asked_{n}": np.array([v]).tobytes() for n, v in {"window": 0, "label": 1, "low": 100, "high": 300, "vec_id": 7}.items()}
    row = {"asked": 0, **numbers, "asked_vectors": near[:1].tobytes()}
    low, high, allowed = hn._bounds(hn.Asked(row, 8), zones, True)
    assert allowed.all() and high[0, 1] < 0 < 100 < low[0, 0]
    for matrix, least, most in zip([near, far], low[0], high[0], strict=True):
        assert (least <= matrix @ near[0] + 1e-9).all() and (matrix @ near[0] <= most + 1e-9).all()


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, label int, vector array<float>")
    assert hn.mine(none, F.lit(True)).count() == 0


@pytest.mark.parametrize("data_dir", data_dirs())
def test_matches_sql(spark, data_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW embeddings AS FROM read_parquet('{os.path.join(data_dir, 'embeddings.parquet')}')")
    assert_same_rows(rows_of(hn.mined_embeddings(spark, data_dir)), con.execute(hn.MINED_EMBEDDINGS_SQL).fetchall())
