"""Input tables and where jobs keep what they store.

Every input is one Parquet table per name inside a data folder.  The declared
schemas below are the typed form that the CSV import produces and that every
report reads; money is ``decimal(18,2)`` and discounts are negative.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, L, D, DT = T.StringType(), T.LongType(), T.DoubleType(), T.DateType()

# The typed input tables, column by column, in stored order.
INPUT_SCHEMAS: dict[str, T.StructType] = {
    "coupons": _schema(
        ("date", S), ("coupon_code", S), ("campaign", S), ("sent", L), ("redeemed", L),
        ("expired", L), ("outstanding", L), ("discount", MONEY), ("revenue", MONEY),
    ),
    "members": _schema(("customer_id", L), ("city", S), ("signup_date", DT), ("last_purchase", DT)),
    "deal_uses": _schema(
        ("customer_id", L), ("date", DT), ("pricing_code", S), ("member_deal", S),
        ("discount", MONEY), ("revenue", MONEY), ("category", S),
    ),
    "newsletters": _schema(
        ("date", DT), ("campaign", S), ("sent", L), ("opens", L), ("clicks", L),
        ("bounces", L), ("unsubscribers", L),
    ),
    "posts": _schema(
        ("date", DT), ("platform", S), ("post_type", S), ("title", S), ("category", S),
        ("likes", L), ("views", L), ("comments", L), ("shares", L), ("saves", L),
        ("watch_time", D), ("skip_rate", D),
    ),
    "followers": _schema(("date", DT), ("platform", S), ("followers", L)),
    "appointments": _schema(
        ("customer_id", L), ("date", DT), ("service", S), ("cancelled", S), ("category", S),
    ),
    "receipts": _schema(("id", L), ("revenue", MONEY)),
    "segments": _schema(("id", L), ("segment", S)),
    "web_events": _schema(
        ("event_id", L), ("ts", T.TimestampNTZType()), ("received_at", T.TimestampNTZType()),
        ("user_id", L), ("event_name", S), ("page_path", S), ("source", S), ("device", S),
        ("search_term", S),
    ),
    "export_lines": _schema(("file_name", S), ("line_no", L), ("line", S)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of a data folder.

    Columns are read by name, so a table stored with extra columns still
    works, and Spark prunes every column a report does not use.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    schema = INPUT_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def storage_root(spark: SparkSession) -> str:
    """The shared folder where jobs store tables, progress and state.

    It is the cluster's ``spark.checkpoint.dir`` (or the checkpoint folder set
    on the context), or else the user's home folder on the default file system.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        files = context._jvm.org.apache.hadoop.fs.FileSystem.get(context._jsc.hadoopConfiguration())
        root = files.getHomeDirectory().toString()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the storage root for one run of a job."""
    return f"{storage_root(spark)}/salonlens/{job}/{uuid.uuid4().hex}"
