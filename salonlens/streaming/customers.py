"""Keeping ``customer_360`` current by merging batches of member and deal rows.

The stored state holds one row per customer with the partial figures that
combine by simple aggregates (a member flag, the least city, first and last
use, revenue and number of uses), including customers whose member row has
not arrived yet.  Merging a batch upserts its per-customer figures into that
state: the new state is written completely beside the old one together with
the list of merged batch numbers, and then swapped in by one rename.  A batch
number already in that list is skipped, so merging a batch again after a
stop and restart changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salonlens.functions import money_sum
from salonlens.sources.warehouse import finish_swap, swap_in, table_exists

STATE_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("is_member", T.BooleanType()),
    T.StructField("city", T.StringType()),
    T.StructField("first_purchase", T.DateType()),
    T.StructField("last_purchase", T.DateType()),
    T.StructField("revenue", T.DecimalType(28, 2)),
    T.StructField("uses", T.LongType()),
])
MERGED_SCHEMA = T.StructType([T.StructField("batch_no", T.LongType())])


def _figures(members: DataFrame, deal_uses: DataFrame) -> DataFrame:
    people = members.select(
        "customer_id", F.lit(True).alias("is_member"), "city",
        F.lit(None).cast("date").alias("first_purchase"), F.lit(None).cast("date").alias("last_purchase"),
        F.lit(None).cast("decimal(28,2)").alias("revenue"), F.lit(0).cast("bigint").alias("uses"),
    )
    uses = deal_uses.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.lit(False).alias("is_member"), F.lit(None).cast("string").alias("city"),
        F.min("date").alias("first_purchase"), F.max("date").alias("last_purchase"),
        money_sum("revenue").cast("decimal(28,2)").alias("revenue"), F.count(F.lit(1)).alias("uses"),
    )
    return people.unionByName(uses)


def _combine(df: DataFrame) -> DataFrame:
    return df.groupBy("customer_id").agg(
        F.bool_or("is_member").alias("is_member"),
        F.min("city").alias("city"),
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.sum("uses").cast("bigint").alias("uses"),
    )


def merged_batches(spark: SparkSession, store: str) -> list[int]:
    finish_swap(spark, store)
    path = f"{store}/merged"
    if not table_exists(spark, path):
        return []
    # The list of merged batch numbers is small: one row per merge.
    return [r.batch_no for r in spark.read.schema(MERGED_SCHEMA).parquet(path).collect()]


def merge_batch(spark: SparkSession, store: str, batch_no: int, members: DataFrame, deal_uses: DataFrame) -> bool:
    """Upsert one batch into the stored state; False when it was merged before."""
    state = f"{store}/state"
    done = merged_batches(spark, state)
    if batch_no in done:
        return False
    incoming = _figures(members, deal_uses)
    if table_exists(spark, f"{state}/rows"):
        incoming = spark.read.schema(STATE_SCHEMA).parquet(f"{state}/rows").unionByName(incoming)
    rows = _combine(incoming)
    merged = spark.createDataFrame([(b,) for b in [*done, batch_no]], MERGED_SCHEMA)
    run = uuid.uuid4().hex
    staged = f"{state}.staged-{run}"
    rows.write.mode("overwrite").parquet(f"{staged}/rows")
    merged.coalesce(1).write.mode("overwrite").parquet(f"{staged}/merged")
    swap_in(spark, state, run)
    return True


def customer_360_table(spark: SparkSession, store: str) -> DataFrame:
    """The current customer 360: members only, as the batch report defines it."""
    finish_swap(spark, f"{store}/state")
    rows = spark.read.schema(STATE_SCHEMA).parquet(f"{store}/state/rows")
    return rows.where("is_member").select(
        "customer_id", "city", "first_purchase", "last_purchase",
        F.coalesce("revenue", F.lit(0).cast("decimal(28,2)")).cast("double").alias("total_revenue"),
        F.coalesce("uses", F.lit(0)).cast("bigint").alias("deal_uses"),
    )


__all__ = ["merge_batch", "merged_batches", "customer_360_table"]
