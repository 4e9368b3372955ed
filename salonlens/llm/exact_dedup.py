"""Exact duplicates: documents whose texts are identical but for the case of A to Z.

Copies are combined in three steps, so that a text with a third of all rows never meets
in one task: every task first combines its own copies, the results are merged within
salted groups, and the salts' winners are merged last.  Each step groups by the whole
text beside its digest, so two texts of one digest stay apart.

A null text counts as empty, and empty texts are copies of each other.  Of a group, the
largest ``doc_id`` stays; a row without one stays only if no copy has one.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salonlens.llm.store import table

SALTS = 64


def normalised(text: Column) -> Column:
    """The text with A to Z in lower case and every other character kept; null is empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def _print_of(digest: Column, body: Column) -> Column:
    """What stands for a text once copies are combined: three independent measures of it."""
    return F.struct(digest.alias("digest"), F.xxhash64(body).alias("hash"), F.length(body).alias("length"))


def _bodies(docs: DataFrame, digest) -> DataFrame:
    rows = docs.select("doc_id", normalised(F.col("text")).alias("body"))
    return rows.select("doc_id", "body", digest(F.col("body")).alias("digest"))


def copy_groups(docs: DataFrame, digest=sha256, salts: int = SALTS) -> DataFrame:
    """One row per distinct text: ``print`` (stands for the text), ``keep_id``, ``group_size``."""
    return (
        _bodies(docs, digest)
        .withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
        .groupBy("digest", "salt", "body")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .groupBy("digest", "body")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .select(_print_of(F.col("digest"), F.col("body")).alias("print"), "keep_id", "group_size")
    )


def exact_duplicates(docs: DataFrame, digest=sha256) -> DataFrame:
    """Per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    ``docs`` needs doc_id and text; other columns are ignored.
    """
    prints = _bodies(docs, digest).select("doc_id", _print_of(F.col("digest"), F.col("body")).alias("print"))
    return prints.join(copy_groups(docs, digest), "print").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("print.digest").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without copies: one row of each distinct text, all columns kept.

    Rows repeated with their doc_id are copies too; one of them stays.
    """
    body = normalised(F.col("text"))
    rows = docs.select(F.struct("*").alias("row"), _print_of(sha256(body), body).alias("print"))
    rows = rows.select("row", F.struct("row.doc_id", "print").alias("key"))
    winners = copy_groups(docs).select(F.struct(F.col("keep_id").alias("doc_id"), "print").alias("key"))
    once = Window.partitionBy("key").orderBy("key")
    return (
        rows.join(winners, "key", "left_semi")
        .withColumn("copy", F.row_number().over(once))
        .where("copy = 1")
        .select("row.*")
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the group of identical texts it belongs to and which one stays."""
    return exact_duplicates(table(spark, data_dir, "documents"))


#: The same groups in SQL, for comparison on small tables.
DOCUMENT_COPIES_SQL = """
WITH bodies AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(body) AS text_sha256
FROM bodies
WINDOW same AS (PARTITION BY body)
"""
