import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

INPUTS = [
    "coupons", "members", "deal_uses", "newsletters", "posts", "followers", "appointments",
    "receipts", "segments", "web_events", "export_lines", "session_versions",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dirs():
    root = data_root()
    return [os.path.join(root, "sf0.01"), os.path.join(root, "odd")]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="salonlens-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("salonlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(data_dir: str):
    con = duckdb.connect()
    for name in INPUTS:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) + 0.0
    if hasattr(v, "as_tuple"):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(actual, expected, ordered=False):
    """Compare two row lists; floats to 6 places, as multisets unless ordered."""
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6), (a, e)
            else:
                assert x == y, (a, e)
