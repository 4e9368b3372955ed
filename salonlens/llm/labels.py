"""Which labelled documents a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents whose labels no classifier sees, and for rows without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(True))


def known_labels(labels: DataFrame, name: str) -> DataFrame:
    """doc_id and label (0 or 1), once per document, without the held-out ones."""
    known = labels.where(F.col(name).isin(0, 1) & ~held_out(F.col("doc_id")))
    return known.groupBy("doc_id").agg(F.max(name).alias("label"))
