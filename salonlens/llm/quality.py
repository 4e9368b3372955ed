"""Quality: a kernel classifier over statistics of whole texts.

Each text is described by a few statistics: its length, the kinds of characters, how often
words repeat.  Random Fourier features of them stand for a Gaussian kernel, so a linear
fit on the features can follow any smooth boundary.  Each task sums the normal equations
of its labelled rows, the sums are added and solved with a ridge, and isotonic regression
on other labelled rows turns the fit into a chance.

All labelled documents are used: two thirds for the fit and the rest for the calibration.
A null text is empty and scored like any other.  Where the labels do not hold both
classes, every score is the share of good documents among them, or 0 without labels.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salonlens.llm.labels import held_out, known_labels
from salonlens.llm.store import stored, table
from salonlens.llm.words import slices, words_of

FEATURES = 300
RIDGE = 1e-3
#: The kernel's width, in standard deviations of the statistics.
BREADTH = 3.0
#: Rows of sums sent to the driver: one per task of the fit.
FIT_TASKS = 16
ACCEPT = 0.5


def _kinds() -> np.ndarray:
    """The kind of each byte: 0 none, 1 capital, 2 other letter, 3 digit, 4 white space, 5 usual mark, 6 symbol."""
    kinds = np.full(256, 6, np.uint8)
    for kind, members in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", bytes(range(97, 123)) + bytes(range(128, 256)), b"0123456789", bytes(range(9, 14)) + b" ", b".,;:'\"-()?"), 1):
        kinds[list(members)] = kind
    return kinds


_KINDS = _kinds()
STATISTICS = 12


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text."""
    texts = pc.fill_null(texts, "")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    kinds = _KINDS[np.frombuffer(b"".join(pc.cast(texts, pa.binary()).to_pylist()), np.uint8)]
    shares = []
    for kind in range(1, 7):
        before = np.append(0, np.cumsum(kinds == kind))
        shares.append((before[ends] - before[ends - sizes]) / np.maximum(sizes, 1))
    words = words_of(texts)
    starts = np.append(0, words.ends)[:-1]
    number = words.ends - starts
    own = np.repeat(np.arange(len(number)), number)
    again = np.append(0, np.cumsum((np.diff(words.codes) == 0) & (np.diff(own) == 0)))
    repeats = again[np.maximum(words.ends - 1, 0)] - again[np.minimum(starts, len(again) - 1)] if len(words.codes) else number * 0
    different, most, pairs = np.zeros(len(number)), np.zeros(len(number)), np.zeros(len(number))
    for i, (start, end) in enumerate(zip(starts.tolist(), words.ends.tolist(), strict=True)):
        if end > start:
            codes = words.codes[start:end].astype(np.int64)
            times = np.unique(codes, return_counts=True)[1]
            different[i], most[i] = len(times), times.max()
            pairs[i] = len(np.unique(codes[1:] * (1 << 31) + codes[:-1])) / max(1, end - start - 1)
    each = np.maximum(number, 1)
    return np.column_stack(
        [*shares, np.log1p(number), sizes / each / 10, repeats / each, different / each, most / each, pairs]
    )


class Model(NamedTuple):
    centre: np.ndarray
    width: np.ndarray
    weights: np.ndarray
    #: Calibration: fitted values and the chance at each.
    fits: np.ndarray
    chances: np.ndarray


def _waves() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(23)
    return rng.normal(size=(STATISTICS, FEATURES)) / BREADTH, rng.uniform(0, 2 * np.pi, FEATURES)


def features(rows: np.ndarray, centre: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised statistics, and a constant."""
    directions, shifts = _waves()
    waves = np.cos((rows - centre) / width @ directions + shifts) * np.sqrt(2 / FEATURES)
    return np.column_stack([waves, np.ones(len(rows))])


def isotonic(values: np.ndarray, hits: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising chances that fit best; neighbours that fall are pooled.  ``values`` ascend."""
    pools: list[list[float]] = []
    for value, hit, count in zip(values, hits, number, strict=True):
        pools.append([value, value, hit, count])
        while len(pools) > 1 and pools[-2][2] * pools[-1][3] >= pools[-1][2] * pools[-2][3]:
            _, high, hit, count = pools.pop()
            pools[-1][1:] = [high, pools[-1][2] + hit, pools[-1][3] + count]
    ends = np.array([[p[0], p[1]] for p in pools]).ravel()
    # One more row of each class keeps the chances off 0 and 1.
    chances = np.repeat([(p[2] + 0.5) / (p[3] + 1) for p in pools], 2)
    return ends, np.maximum.accumulate(chances)


def _stat_batches(batches):
    for batch in batches:
        for part in slices(batch):
            rows = statistics(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(list(rows), pa.list_(pa.float64()))], ["doc_id", "stats"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


def _sum_batches(batches, centre, width):
    size = FEATURES + 1
    left, right = np.zeros((size, size)), np.zeros(size)
    for batch in batches:
        waves = features(_matrix(batch.column("stats")), centre, width)
        left += waves.T @ waves
        right += waves.T @ batch.column("label").to_numpy().astype(float)
    yield pa.RecordBatch.from_pylist([{"sums": np.append(left.ravel(), right).tobytes()}])


def _fit_batches(batches, model: Model):
    for batch in batches:
        fits = features(_matrix(batch.column("stats")), model.centre, model.width) @ model.weights
        chances = np.interp(fits, model.fits, model.chances)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fits), pa.array(chances)], ["doc_id", "fit", "score"])


def described(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of each text, stored."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return stored(docs.select("doc_id", "text").mapInArrow(_stat_batches, f"doc_id {kind}, stats array<double>"), "statistics")


def scored(stats: DataFrame, model: Model) -> DataFrame:
    """doc_id, the plain fit and the calibrated score."""
    kind = stats.schema["doc_id"].dataType.simpleString()
    return stats.select("doc_id", "stats").mapInArrow(
        lambda batches: _fit_batches(batches, model), f"doc_id {kind}, fit double, score double"
    )


def fitted(stats: DataFrame, labels: DataFrame) -> Model:
    """A model from described documents and their labels (doc_id and quality)."""
    known = stored(stats.join(known_labels(labels, "quality"), "doc_id"), "labelled")
    checks = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    fit_rows = known.where(~checks)
    one = [F.col("stats")[i] for i in range(STATISTICS)]
    shape = fit_rows.agg(*map(F.avg, one), *map(F.stddev_pop, one), F.min("label"), F.max("label")).first()
    share = known.agg(F.avg("label")).first()[0] or 0.0
    flat = np.zeros(FEATURES + 1)
    if shape[-2] is None or shape[-2] == shape[-1]:
        return Model(np.zeros(STATISTICS), np.ones(STATISTICS), flat, np.array([0.0]), np.array([share]))
    centre, width = np.array(shape[:STATISTICS]), np.maximum(np.array(shape[STATISTICS:-2]), 1e-3)
    sums = fit_rows.coalesce(FIT_TASKS).mapInArrow(lambda b: _sum_batches(b, centre, width), "sums binary").collect()
    total = np.sum([np.frombuffer(r.sums) for r in sums], axis=0)
    left, right = total[: flat.size**2].reshape(flat.size, -1), total[flat.size**2 :]
    number = left[-1, -1]
    weights = np.linalg.solve(left + RIDGE * number / FEATURES * np.eye(flat.size), right)
    plain = Model(centre, width, weights, np.array([0.0]), np.array([share]))
    # Fits are counted in steps of a thousandth, so what comes back does not grow with the rows.
    fits = scored(known.where(checks), plain).join(known.select("doc_id", "label"), "doc_id")
    steps = fits.groupBy(F.round(F.greatest(F.least("fit", F.lit(3.0)), F.lit(-3.0)), 3).alias("fit")).agg(F.sum("label"), F.count(F.lit(1)))
    steps = np.array(sorted(map(tuple, steps.collect())), float).reshape(-1, 3)
    if not len(steps):
        return plain._replace(fits=np.array([0.0, 1.0]), chances=np.array([0.0, 1.0]))
    return plain._replace(**dict(zip(("fits", "chances"), isotonic(*steps.T), strict=True)))


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document and whether it counts as good."""
    stats = described(table(spark, data_dir, "documents"))
    found = scored(stats, fitted(stats, table(spark, data_dir, "labels")))
    return found.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted")
    )
