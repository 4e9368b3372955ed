"""Exact nearest neighbours by inner product, over an index of pivots and distances.

Vectors are stretched to one length by an extra component, so the largest inner product
is the smallest distance.  Every vector is filed under its nearest pivot at its distance
from it, and the sorted file is cut into annuli: blocks of neighbours in that order.  A
block of queries first looks into the annulus where it lies itself; the scores found there
bound how far its answers can be.  By the triangle inequality only annuli within that
bound of the queries' own distances can hold better ones, so the search widens to these
and stops.  The index leaves nothing out: results are exact.

The pivots are a bounded sample (``pivots``); every vector is filed.  Components are whole
numbers, so scores are exact and ties are real; they go to the smaller vec_id.

Vectors that are null or hold a null or non-finite component take no part.  Shorter
vectors count as filled up with zeros.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salonlens.llm.store import stored, table

PIVOTS = 64
#: Most vectors in one annulus and most queries in one block.
BLOCK_VECTORS, BLOCK_QUERIES = 16384, 1024
#: Far above the rounding error of a distance, far below a difference that matters.
MARGIN = 1e-3


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def _whole(lists: pa.Array, scale: float, width: int) -> np.ndarray:
    """A matrix of floor(scale * x), one row per vector, zeros where a vector is short."""
    values = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def _distances(squares: np.ndarray, matrix: np.ndarray, extra: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of stretched vectors from every pivot; ``squares`` are the vectors' squared lengths then."""
    products = matrix @ pivots[:, :-1].T + extra[:, None] * pivots[:, -1]
    return np.sqrt(np.maximum(squares[:, None] + (pivots**2).sum(1) - 2 * products, 0))


class Space:
    """What all tasks know: the scale, the vectors' width and largest squared length, the pivots."""

    def __init__(self, scale: float, sample: list, width: int, longest: float):
        self.scale, self.width, self.longest = scale, width, longest
        matrix = _whole(pa.array(sample, pa.list_(pa.float64())), scale, width)
        self.pivots = np.column_stack([matrix, np.sqrt(np.maximum(longest - (matrix**2).sum(1), 0))])

    def from_pivots(self, matrix: np.ndarray, query: bool) -> np.ndarray:
        own = (matrix**2).sum(1)
        extra = np.zeros(len(matrix)) if query else np.sqrt(np.maximum(self.longest - own, 0))
        return _distances(own + extra**2, matrix, extra, self.pivots)


def _filed(batches, space: Space, query: bool):
    for batch in batches:
        matrix = _whole(batch.column("vector"), space.scale, space.width)
        if not len(matrix):
            continue
        away = space.from_pivots(matrix, query)
        nearest = away.argmin(1)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("vec_id"),
                pa.array([row.tobytes() for row in matrix.astype(np.int64)], pa.binary()),
                pa.array(nearest.astype(np.int32)),
                pa.array(away[np.arange(len(nearest)), nearest]),
            ],
            ["vec_id", "vector", "pivot", "distance"],
        )


def _blocks(batches, most: int, by_pivot: bool):
    """Cut sorted rows into blocks of at most ``most``, each with one pivot if asked."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        pivots = batch.column("pivot").to_numpy()
        cuts = np.flatnonzero(np.diff(pivots)) + 1 if by_pivot else np.zeros(0, int)
        for start, stop in zip([0, *cuts], [*cuts, len(pivots)], strict=True):
            for first in range(start, stop, most):
                part = batch.slice(first, min(most, stop - first))
                away = part.column("distance").to_numpy()
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "block": block,
                            "pivot": int(pivots[first]),
                            "near": float(away.min()),
                            "far": float(away.max()),
                            "ids": part.column("vec_id").to_numpy().tobytes(),
                            "vectors": b"".join(part.column("vector").to_pylist()),
                        }
                    ],
                    _BLOCK,
                )
                block += 1


_BLOCK = pa.schema([("block", pa.int64()), ("pivot", pa.int32()), ("near", pa.float64()), ("far", pa.float64()), ("ids", pa.binary()), ("vectors", pa.binary())])
_BLOCK_COLUMNS = "block long, pivot int, near double, far double, ids binary, vectors binary"


def _best(batches, space: Space, k: int):
    """The k best of a block for each query of a block."""
    for batch in batches:
        for row in batch.to_pylist():
            query_ids = np.frombuffer(row["query_ids"], np.int64)
            queries = np.frombuffer(row["queries"], np.int64).reshape(-1, space.width)
            ids = np.frombuffer(row["ids"], np.int64)
            order = np.argsort(ids, kind="stable")
            ids, vectors = ids[order], np.frombuffer(row["vectors"], np.int64).reshape(-1, space.width)[order]
            # Products of doubles are exact while they stay below 2 ** 53.
            exact = space.longest < 2**52
            products = (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64) if exact else queries @ vectors.T
            for query, scores in zip(query_ids, products, strict=True):
                own = ids != query
                scores, others = scores[own], ids[own]
                if len(scores) > k:
                    good = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                    scores, others = scores[good], others[good]
                best = np.argsort(-scores, kind="stable")[:k]
                if len(best):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(best), row["query_block"])), pa.array(np.full(len(best), query)), pa.array(others[best]), pa.array(scores[best])],
                        ["query_block", "query_id", "vec_id", "score"],
                    )


def _merged(batches):
    """Small batches joined into larger ones."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= 8192:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, rows = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _reach(batches, space: Space, k: int):
    """For every block of queries and pivot, the distances between which answers can lie."""
    for batch in batches:
        for row in batch.to_pylist():
            queries = np.frombuffer(row["queries"], np.int64).reshape(-1, space.width).astype(float)
            floor = {r["query_id"]: r["floor"] for r in row["floors"] or [] if r["found"] == k}
            least = np.array([floor.get(i, -np.inf) for i in np.frombuffer(row["query_ids"], np.int64).tolist()])
            widest = np.sqrt(np.maximum((queries**2).sum(1) + space.longest - 2 * least, 0)) + MARGIN
            away = space.from_pivots(queries, True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(space.pivots), row["query_block"])),
                    pa.array(np.arange(len(space.pivots), dtype=np.int32)),
                    pa.array((away - widest[:, None]).min(0)),
                    pa.array((away + widest[:, None]).max(0)),
                ],
                ["query_block", "pivot", "low", "high"],
            )


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, scale: float = 1.0, pivots: int = PIVOTS) -> DataFrame:
    """The k highest inner products of every query with all other vectors.

    ``vectors`` has vec_id and vector, and ``is_query`` tells which rows are queries.
    Components are turned into floor(scale * x).  Returns query_id, rank from 1, vec_id
    and score; fewer than k rows where there are fewer other vectors.
    """
    vectors = vectors.where(usable(F.col("vector")) & F.col("vec_id").isNotNull())
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>"), is_query.alias("is_query"))
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + F.pow(F.floor(x * scale).cast("double"), F.lit(2.0)))
    width, longest = vectors.agg(F.max(F.size("vector")), F.max(square)).first()
    sample = [r.vector for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()]
    space = Space(scale, sample, width or 1, longest or 0.0)

    def blocks(rows: DataFrame, most: int, query: bool) -> DataFrame:
        filed = rows.select("vec_id", "vector").mapInArrow(
            lambda b: _filed(b, space, query), "vec_id long, vector binary, pivot int, distance double"
        )
        order = ["pivot", "distance", "vec_id"]
        if query:
            filed = filed.repartition(1 + rows.count() // most, F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)))
        else:
            filed = filed.repartitionByRange(*order)
        return stored(
            filed.sortWithinPartitions(*order).mapInArrow(lambda b: _blocks(b, most, not query), _BLOCK_COLUMNS), "blocks"
        )

    annuli = blocks(vectors, BLOCK_VECTORS, False)
    asked = blocks(vectors.where("is_query"), BLOCK_QUERIES, True)
    asked = asked.select(F.col("block").alias("query_block"), F.col("pivot").alias("query_pivot"), F.col("near").alias("query_near"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    places = annuli.select("block", "pivot", "near", "far")

    def compare(visits: DataFrame) -> DataFrame:
        return visits.join(asked.select("query_block", "query_ids", "queries"), "query_block").join(
            annuli.select("block", "ids", "vectors"), "block"
        ).mapInArrow(lambda b: _merged(_best(b, space, k)), "query_block long, query_id long, vec_id long, score long")

    away = F.greatest(F.col("near") - F.col("query_near"), F.col("query_near") - F.col("far"), F.lit(0.0))
    home = asked.join(places, F.col("query_pivot") == F.col("pivot")).groupBy("query_block").agg(F.min_by("block", away).alias("block"))
    floors = compare(home).groupBy("query_block", "query_id").agg(F.min("score").alias("floor"), F.count(F.lit(1)).alias("found"))
    floors = floors.groupBy("query_block").agg(F.collect_list(F.struct("query_id", "floor", "found")).alias("floors"))
    reach = asked.join(floors, "query_block", "left").select("query_block", "query_ids", "queries", "floors").mapInArrow(
        lambda b: _reach(b, space, k), "query_block long, pivot int, low double, high double"
    )
    visits = reach.join(places, "pivot").where("near <= high and far >= low").select("query_block", "block")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = compare(visits).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest of all embeddings for every hundredth one."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, F.col("vec_id") % 100 == 0, k=10, scale=1024.0)


#: The same neighbours by comparing every query with every vector, for small tables.
NEAREST_EMBEDDINGS_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM whole q JOIN whole v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER best AS rank, vec_id, score
FROM scores
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY row_number() OVER best <= 10
"""
