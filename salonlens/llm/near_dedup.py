"""Near duplicates: documents that share most of their word shingles, found by MinHash.

A document's sketch comes from one permutation of its shingles' hashes, with empty bins
filled from others, and is cut into bands; documents that agree in a band share a bucket.
Documents with equal sets are first taken together, so only different sets meet.  In each
bucket every member is compared with a few centres, not with every other member, so the
pairs stay in proportion to the documents.  A pair becomes a link only when its full sets
are similar enough, and linked documents form groups.

Two documents of similarity 0.8 share none of the 32 buckets once in 20 million times.
Links between two members that are no centres matter only where nothing else joins them;
the centres are drawn in several orders so that this, too, is rare.

A null text is empty, and empty texts are linked with nothing.  Rows of one doc_id count
as one document.  Rows without a doc_id belong to no group and always stay.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salonlens.llm.components import components
from salonlens.llm.shingles import band_keys, shingle_sets, sketch
from salonlens.llm.store import stored, table
from salonlens.llm.words import slices

#: Each order of the documents gives a bucket one centre: the member that comes first.
ORDERS = [0, *np.random.default_rng(11).integers(1, 2**62, 5).tolist()]
#: Below this many candidates their ids are sent to every task instead of shuffling all texts.
BROADCAST_IDS = 1_000_000


def _sketch_batches(batches, width: int):
    for batch in batches:
        for part in slices(batch):
            sizes, prints, keys = [], [], []
            for hashes in shingle_sets(part.column("text"), width):
                sizes.append(len(hashes))
                prints.append(xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None)
                keys.append(band_keys(sketch(hashes)) if len(hashes) else None)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_hash", "bands"],
            )


def _set_batches(batches, width: int):
    for batch in batches:
        for part in slices(batch):
            sets = [s.view(np.int64) for s in shingle_sets(part.column("text"), width)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])


def candidate_pairs(sketched: DataFrame) -> DataFrame:
    """Pairs a < b of documents that share a bucket, one of them a centre of it."""
    members = sketched.select("doc_id", F.explode("bands").alias("bucket"))
    first = [F.min(F.col("doc_id").bitwiseXOR(F.lit(o))).bitwiseXOR(F.lit(o)) for o in ORDERS]
    centres = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), F.array(*first).alias("centres"))
    centres = centres.where("members > 1").select("bucket", F.array_distinct("centres").alias("centres"))
    pairs = members.join(centres, "bucket").select("doc_id", F.explode("centres").alias("centre"))
    return pairs.where("doc_id <> centre").select(
        F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")
    ).distinct()


def links(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full sets are similar: 100 * intersection >= percent * union."""
    pairs = stored(pairs, "pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    if pairs.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    sets = stored(
        docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
        .mapInArrow(lambda batches: _set_batches(batches, width), "doc_id long, shingles array<long>"),
        "sets",
    )
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a")
    both = both.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b")
    shared = F.size(F.array_intersect("left", "right"))
    return both.select("a", "b", shared.alias("shared"), (F.size("left") + F.size("right") - shared).alias("all")).where(
        F.col("shared") * 100 >= F.col("all") * percent
    ).select("a", "b")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest doc_id reachable over links, and ``kept`` marks that
    document.  ``width`` is the number of words in a shingle.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketched = stored(
        docs.mapInArrow(
            lambda batches: _sketch_batches(batches, width),
            "doc_id long, n_shingles long, set_hash binary, bands array<long>",
        ),
        "sketches",
    )
    classes = sketched.where("n_shingles > 0").groupBy("set_hash").agg(F.min("doc_id").alias("first_id"))
    firsts = classes.select(F.col("first_id").alias("doc_id"))
    pairs = candidate_pairs(sketched.where("n_shingles > 0").join(firsts, "doc_id", "left_semi"))
    groups = components(links(docs, pairs, width, percent))
    classes = classes.join(groups, classes["first_id"] == groups["node"], "left").select(
        "set_hash", F.coalesce("component_id", "first_id").alias("component_id")
    )
    found = sketched.select("doc_id", "n_shingles", "set_hash").join(classes, "set_hash", "left")
    linked = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    component = F.when(linked, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the smallest doc_id, all columns kept."""
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("key"))
    leaving = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("key"))
    return rows.join(leaving, "key", "left_anti").select("row.*")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the group of texts that share four fifths of their word pairs."""
    return near_duplicates(table(spark, data_dir, "documents"), width=2)
