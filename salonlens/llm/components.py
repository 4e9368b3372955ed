"""Connected components of links between numbered things, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salonlens.llm.store import stored


def _directed(links: DataFrame) -> DataFrame:
    """Every link from both ends."""
    ends = F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                   F.struct(F.col("b").alias("node"), F.col("a").alias("other")))
    return links.select(F.inline(ends))


def _to_smallest(directed: DataFrame, larger: bool) -> DataFrame:
    """Link a node's neighbours to the smallest of them and itself, in place of the node.

    With ``larger`` the neighbours above the node move, otherwise those below it and itself.
    """
    near = directed if larger else directed.where("other < node")
    least = near.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    if larger:
        moved = near.where("other > node").join(least, "node").select(F.col("other").alias("b"), F.col("least").alias("a"))
    else:
        moved = near.join(least, "node").select(F.col("other").alias("b"), F.col("least").alias("a"))
        moved = moved.union(least.select(F.col("node").alias("b"), F.col("least").alias("a")))
    return moved.where("a < b").select("a", "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component_id``, its smallest reachable node, for every node but those smallest ones.

    ``links`` has whole-number columns a and b.  Links are moved in turn to each node's
    smallest neighbour until they form one star for each component; the number of turns
    grows with the logarithm of a component's size.  A node with very many links is only
    an aggregate and a join key, never one task's list.
    """
    links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        links = stored(_to_smallest(_directed(_to_smallest(_directed(links), True)), False), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            return links.select(F.col("b").alias("node"), F.col("a").alias("component_id"))
        seen = state
