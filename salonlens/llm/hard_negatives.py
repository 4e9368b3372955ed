"""Hard negatives: other classes' vectors that come close to an anchor's own positives.

An anchor's positives are its best-scoring vectors of the same label.  A negative is hard for
a positive when its label differs and its score lies in a window just below the positive's.

Candidates are sorted along a Hilbert curve through the sample's main directions, so that
neighbours in that order are neighbours in space, and stored as Parquet rows of one block each
with the least and greatest value of every dimension.  From these, interval arithmetic bounds
the score any vector of a block can have with an anchor, and only blocks whose bounds meet an
anchor's window are compared with it.  One look into the nearest block first gives each window
a floor below which nothing can be among its first few.  The bounds leave nothing out: results
are exact, and how much they skip depends on how clustered the vectors are.

Components are whole numbers, so scores are exact as long as they fit in 62 bits; ties go to
the smaller vec_id.  Rows without
a vec_id or label take no part, nor do vectors that are null or hold a null or non-finite
component.  Shorter vectors count as filled up with zeros.  Rows that share a vec_id count
once, as the one with the smallest label (of these, the smallest vector).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salonlens.llm.store import stored, table

#: Vectors that the curve's directions are taken from; all vectors are put in its order.
SAMPLE = 1024
AXES, AXIS_BITS = 4, 12
BLOCK_VECTORS, BLOCK_WINDOWS, GROUP_BLOCKS = 4096, 2048, 512
_LEAST, _MOST = -(1 << 62), 1 << 62


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places of grid points (one row each, ``bits`` bits per axis) along a Hilbert curve, by Skilling's method."""
    axes = [column.copy() for column in points.T.astype(np.int64)]
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in axes:
            inside = (axis >> bit) & 1 == 1
            swapped = np.where(inside, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(inside, below, swapped)
            axis ^= swapped
    for earlier, axis in zip(axes, axes[1:], strict=False):
        axis ^= earlier
    turn = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    key = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | ((axis ^ turn) >> bit) & 1
    return key


def _matrix(lists: pa.Array, scale: float, width: int) -> np.ndarray:
    """floor(scale * x) of every component, one row per vector."""
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False))
    return matrix


class Curve:
    """A Hilbert curve through the main directions of a sample of vectors."""

    def __init__(self, sample: np.ndarray):
        self.middle = sample.mean(0) if len(sample) else np.zeros(sample.shape[1])
        around = sample - self.middle
        self.directions = np.linalg.svd(around, full_matrices=False)[2][:AXES].T
        self.reach = max(float(np.abs(around @ self.directions).max(initial=0)), 1e-9)

    def keys(self, matrix: np.ndarray) -> np.ndarray:
        cells = 1 << AXIS_BITS
        along = ((matrix - self.middle) @ self.directions / self.reach + 1) * (cells / 2)
        return hilbert_keys(np.clip(along, 0, cells - 1), AXIS_BITS)


def _placed(batches, curve: Curve, scale: float, width: int):
    for batch in batches:
        matrix = _matrix(batch.column("vector"), scale, width)
        keys = curve.keys(matrix) if len(matrix) else np.zeros(0, np.int64)
        vectors = pa.array([row.tobytes() for row in matrix], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), batch.column("label"), batch.column("is_anchor"), vectors, pa.array(keys)],
            ["vec_id", "label", "is_anchor", "vector", "place"],
        )


def _numbers(batch: pa.RecordBatch, name: str) -> bytes:
    return batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64).tobytes()


def _vectors(data: bytes, width: int) -> np.ndarray:
    return np.frombuffer(data, np.float64).reshape(-1, width)


def _runs(batches, most: int):
    """Runs of at most ``most`` neighbouring rows with a number of their own."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for first in range(0, len(batch), most):
            yield number, batch.slice(first, most)
            number += 1


def _candidate_blocks(batches, most: int, width: int):
    for number, rows in _runs(batches, most):
        vectors = b"".join(rows.column("vector").to_pylist())
        matrix, labels = _vectors(vectors, width), rows.column("label").to_numpy()
        yield pa.RecordBatch.from_pylist([{
            "block": number, "least": matrix.min(0).tobytes(), "greatest": matrix.max(0).tobytes(),
            "label": int(labels[0]) if (labels == labels[0]).all() else None,
            "ids": _numbers(rows, "vec_id"), "labels": _numbers(rows, "label"), "vectors": vectors,
        }], _CANDIDATES)


_CANDIDATES = pa.schema([("block", pa.int64()), ("least", pa.binary()), ("greatest", pa.binary()), ("label", pa.int64()),
                         ("ids", pa.binary()), ("labels", pa.binary()), ("vectors", pa.binary())])
_CANDIDATE_COLUMNS = "block long, least binary, greatest binary, label long, ids binary, labels binary, vectors binary"


def _asked_blocks(batches, most: int):
    for number, rows in _runs(batches, most):
        numbers = {f"asked_{name}": _numbers(rows, name) for name in ("window", "label", "low", "high", "vec_id")}
        row = {"asked": number, **numbers, "asked_vectors": b"".join(rows.column("vector").to_pylist())}
        yield pa.RecordBatch.from_pylist([row])


_ASKED_COLUMNS = (
    "asked long, asked_window binary, asked_label binary, asked_low binary, asked_high binary, "
    "asked_vec_id binary, asked_vectors binary"
)


class Asked:
    """A block of windows: the anchors' ids, labels and vectors and the scores they look for."""

    def __init__(self, row: dict, width: int):
        names = ("window", "label", "low", "high", "vec_id")
        self.window, self.label, self.low, self.high, self.id = (np.frombuffer(row[f"asked_{n}"], np.int64) for n in names)
        self.vectors = _vectors(row["asked_vectors"], width)


def _bounds(asked: Asked, group: list[dict], same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least and greatest score of every window's anchor with each block, and whether labels allow any."""
    least, greatest = (np.array([np.frombuffer(b[name]) for b in group]).T for name in ("least", "greatest"))
    up, down = np.maximum(asked.vectors, 0), np.minimum(asked.vectors, 0)
    only = np.array([_LEAST if b["label"] is None else b["label"] for b in group])
    equal = asked.label[:, None] == only
    return up @ least + down @ greatest, up @ greatest + down @ least, equal | (only == _LEAST) if same else ~equal


def _homes(batches, width: int, same: bool):
    """The block of each group whose middle score comes closest to the top of the windows."""
    for batch in batches:
        for row in batch.to_pylist():
            asked = Asked(row, width)
            low, high, allowed = _bounds(asked, row["zones"], same)
            off = np.abs((low + high) / 2 - np.minimum(asked.high, high.max(1))[:, None])
            cost = np.where(allowed, off, 2 * off.max() + 1).mean(0)
            best = int(cost.argmin())
            yield pa.RecordBatch.from_pylist([{"asked": row["asked"], "block": row["zones"][best]["block"], "cost": cost[best]}])


def _visits(batches, width: int, same: bool, k: int):
    """The blocks that can hold answers, each with the windows that must read it and their floors."""
    for batch in batches:
        for row in batch.to_pylist():
            asked = Asked(row, width)
            floor = {(f["anchor_id"], f["window"]): f["floor"] for f in row["floors"] or [] if f["found"] == k}
            floors = np.array([floor.get(key, _LEAST) for key in zip(asked.id.tolist(), asked.window.tolist(), strict=True)])
            floors = np.maximum(floors, asked.low)
            low, high, allowed = _bounds(asked, row["zones"], same)
            # Room for rounding where scores pass 2 ** 53.
            slack = 1e-9 * np.maximum(np.abs(low), np.abs(high))
            needed = allowed & (high + slack >= floors[:, None]) & (low - slack <= asked.high[:, None])
            found = []
            for number in np.flatnonzero(needed.any(0)):
                who = np.flatnonzero(needed[:, number])
                found.append({"asked": row["asked"], "block": row["zones"][number]["block"],
                              "who": who.tobytes(), "floors": floors[who].tobytes()})
            if found:
                yield pa.RecordBatch.from_pylist(found)


def _compared(batches, width: int, same: bool, k: int, exact: bool):
    """The first k answers of a block for every window that reads it."""
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            asked = Asked(row, width)
            who = np.frombuffer(row["who"], np.int64) if row["who"] is not None else np.arange(len(asked.id))
            floors = np.frombuffer(row["floors"], np.int64) if row["floors"] is not None else asked.low
            ids, labels = (np.frombuffer(row[name], np.int64) for name in ("ids", "labels"))
            # An anchor's windows share its scores.
            anchors, first, again = np.unique(asked.id[who], return_index=True, return_inverse=True)
            own, vectors = asked.vectors[who][first], _vectors(row["vectors"], width)
            products = own @ vectors.T if exact else own.astype(np.int64) @ vectors.astype(np.int64).T
            fits = ((asked.label[who][first][:, None] == labels) == same) & (anchors[:, None] != ids)
            scores = np.where(fits, products, _LEAST).astype(np.int64)[again]
            at, other = np.nonzero((scores >= floors[:, None]) & (scores <= asked.high[who][:, None]) & (scores > _LEAST))
            score = scores[at, other]
            order = np.lexsort((ids[other], -score, at))
            at, other, score = at[order], other[order], score[order]
            begins = np.searchsorted(at, at)
            kept = np.arange(len(at)) - begins < k
            if kept.any():
                chosen = who[at[kept]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(chosen), row["asked"])), pa.array(asked.id[chosen]), pa.array(asked.window[chosen]),
                     pa.array(ids[other[kept]]), pa.array(score[kept])],
                    ["asked", "anchor_id", "window", "vec_id", "score"],
                )


def first_in_windows(windows: DataFrame, blocks: DataFrame, same: bool, k: int, width: int, exact: bool) -> DataFrame:
    """The k highest scores within each window: anchor_id, window, rank, vec_id and score.

    ``windows`` has the anchor's vec_id, label, vector and place, the window's number and its
    lowest and highest score.  ``same`` asks for the anchor's own label, else for all others.
    """
    order = ["place", "vec_id", "window"]
    asked = windows.repartitionByRange(*order).sortWithinPartitions(*order)
    asked = stored(asked.mapInArrow(lambda b: _asked_blocks(b, BLOCK_WINDOWS), _ASKED_COLUMNS), "windows")
    # Every block of windows meets every group of zone maps; a group holds the maps of up to about GROUP_BLOCKS blocks.
    groups = 1 + blocks.count() // GROUP_BLOCKS
    number = F.pmod(F.xxhash64("block"), F.lit(groups))
    zones = blocks.groupBy(number.alias("group")).agg(F.collect_list(F.struct("block", "least", "greatest", "label")).alias("zones"))
    meet = asked.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))).join(zones, "group")

    def compare(visits: DataFrame) -> DataFrame:
        held = blocks.select("block", "ids", "labels", "vectors")
        return visits.join(asked, "asked").join(held, "block").mapInArrow(
            lambda b: _compared(b, width, same, k, exact), "asked long, anchor_id long, window long, vec_id long, score long"
        )

    homes = meet.mapInArrow(lambda b: _homes(b, width, same), "asked long, block long, cost double")
    homes = homes.groupBy("asked").agg(F.min_by("block", "cost").alias("block"))
    none = F.lit(None).cast("binary")
    floors = compare(homes.withColumns({"who": none, "floors": none})).groupBy("asked", "anchor_id", "window").agg(
        F.min("score").alias("floor"), F.count(F.lit(1)).alias("found")
    )
    floors = floors.groupBy("asked").agg(F.collect_list(F.struct("anchor_id", "window", "floor", "found")).alias("floors"))
    visits = meet.join(floors, "asked", "left").mapInArrow(
        lambda b: _visits(b, width, same, k), "asked long, block long, who binary, floors binary"
    )
    ranked = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    found = compare(visits).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    return found.select("anchor_id", "window", "rank", "vec_id", "score")


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
    lowest: int = 80, highest: int = 100, scale: float = 1.0,
) -> DataFrame:
    """Hard negatives of every anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    ``vectors`` has vec_id, label and vector; components become floor(scale * x).  A negative's
    score lies between ``lowest`` and ``highest`` per cent of the positive's.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"), is_anchor.alias("is_anchor")
    ).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("vec_id", "row.*")
    rows = stored(rows, "labelled-vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + F.pow(F.floor(x * scale).cast("double"), F.lit(2.0)))
    width, longest = rows.agg(F.max(F.size("vector")), F.max(square)).first()
    width, exact = width or 1, (longest or 0) < 2**52
    sample = rows.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow().column(0)
    curve = Curve(np.vstack([np.zeros((0, width)), *(_matrix(c, scale, width) for c in sample.chunks)]))

    placed = stored(rows.mapInArrow(
        lambda b: _placed(b, curve, scale, width), "vec_id long, label long, is_anchor boolean, vector binary, place long"
    ), "placed-vectors")
    along = placed.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
    blocks = stored(along.mapInArrow(lambda b: _candidate_blocks(b, BLOCK_VECTORS, width), _CANDIDATE_COLUMNS), "candidate-blocks")
    anchors = placed.where("is_anchor").drop("is_anchor")

    def looking(low: Column, high: Column, window: Column, rows: DataFrame) -> DataFrame:
        return rows.select("vec_id", "label", "vector", "place", window.alias("window"), low.alias("low"), high.alias("high"))

    everything = looking(F.lit(_LEAST), F.lit(_MOST), F.lit(0).cast("long"), anchors)
    own = stored(first_in_windows(everything, blocks, True, positives, width, exact), "positives")
    own = own.select(F.col("anchor_id").alias("vec_id"), F.col("rank").cast("long").alias("positive"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))

    def hundredths(share: int) -> Column:
        """share * positive_score / 100, rounded down in whole numbers."""
        return F.expr(f"({share} * positive_score - pmod({share} * positive_score, 100)) div 100")

    near = looking(-hundredths(-lowest), hundredths(highest), F.col("positive"), anchors.join(own, "vec_id")).where("low <= high")
    found = first_in_windows(near, blocks, False, negatives, width, exact)
    found = found.select(F.col("anchor_id"), F.col("window"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    pairs = own.select(F.col("vec_id").alias("anchor_id"), F.col("positive").alias("window"), "positive_id", "positive_score")
    return found.join(pairs, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def mined_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh row is moved to the next of ten labels first."""
    vectors = table(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = vectors.select("vec_id", label.alias("label"), F.col("embedding").alias("vector"))
    return mine(vectors, F.col("vec_id") % 100 == 0, scale=256.0)


#: The same negatives by comparing every anchor with every vector, for small tables.
MINED_EMBEDDINGS_SQL = """
WITH whole AS (
    SELECT vec_id, CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END AS label,
           list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND embedding IS NOT NULL
      AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT a.vec_id AS anchor_id, v.vec_id, a.label = v.label AS same,
           coalesce(list_inner_product(a.vector, v.vector), 0)::BIGINT AS score
    FROM whole a JOIN whole v ON a.vec_id <> v.vec_id
    WHERE a.vec_id % 100 = 0
), positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scores WHERE same
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive_id, row_number() OVER hardest AS rank, n.vec_id AS negative_id, positive_score, n.score AS negative_score
FROM positives p JOIN scores n USING (anchor_id)
WHERE NOT n.same AND 80 * positive_score <= 100 * n.score AND 100 * n.score <= 100 * positive_score
WINDOW hardest AS (PARTITION BY anchor_id, positive_id ORDER BY n.score DESC, n.vec_id)
QUALIFY row_number() OVER hardest <= 5
"""
