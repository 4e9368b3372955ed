"""Web event stream: clean events, live daily figures and live sessions.

Events arrive in landing files in arrival (``received_at``) order; an event
can arrive up to days after it happened, and a redelivered event is an exact
copy.  Per micro-batch:

* **clean events**: events are stored by the date they arrived, and those
  already stored for a batch's arrival dates are dropped (copies are
  identical, arrival time included), so a file may land however late;
* **daily figures**: the batch adds its new events and page views to their
  dates, and its new (date, user) pairs to the user counts; a late event
  updates its own date;
* **sessions**: the new events are cut into session segments, merged with
  the stored sessions within the gap of them, and the merged sessions
  replace those stored sessions (which are retired, not deleted).  Stored
  sessions are partitioned by the day they end, so finding the ones near a
  batch reads only the days since its earliest event, minus the gap.

Tables live under one state folder:
``clean/batch_id=…/arrival=…``, ``pairs/batch_id=…/date=…``,
``daily/batch_id=…``, ``sessions/batch_id=…/end_date=…`` and
``retired/batch_id=…/end_date=…``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salonlens.operators.web import micros, sessionize
from salonlens.sources.tables import INPUT_SCHEMAS
from salonlens.sources.warehouse import table_exists

EVENT_SCHEMA = INPUT_SCHEMAS["web_events"]
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]


def _with(base: T.StructType, *fields) -> T.StructType:
    return T.StructType([*base.fields, *[T.StructField(n, t, True) for n, t in fields]])


_BATCH = ("batch_id", T.IntegerType())
_NTZ = T.TimestampNTZType()
# The stored state tables, with their partition columns.
STATE_SCHEMAS = {
    "clean": _with(EVENT_SCHEMA, ("date", T.DateType()), ("arrival", T.DateType()), _BATCH),
    "pairs": _with(T.StructType(), ("date", T.DateType()), ("user_id", T.LongType()), _BATCH),
    "daily": _with(
        T.StructType(), ("date", T.DateType()), ("events", T.LongType()), ("page_views", T.LongType()),
        ("users", T.LongType()), _BATCH,
    ),
    "sessions": _with(
        T.StructType(), ("user_id", T.LongType()), ("session_start", _NTZ), ("session_end", _NTZ),
        ("events", T.LongType()), ("page_views", T.LongType()), ("source", T.StringType()),
        ("device", T.StringType()), ("first_id", T.LongType()), ("purchase", T.BooleanType()),
        ("end_date", T.DateType()), _BATCH,
    ),
    "retired": _with(
        T.StructType(), ("user_id", T.LongType()), ("session_start", _NTZ), ("origin", T.IntegerType()),
        ("end_date", T.DateType()), _BATCH,
    ),
}


def _read(spark: SparkSession, state: str, table: str) -> DataFrame | None:
    path = f"{state}/{table}"
    if not table_exists(spark, path):
        return None
    return spark.read.schema(STATE_SCHEMAS[table]).parquet(path)


def _large(df: DataFrame) -> DataFrame:
    """Rows that grow with the log: joined by a shuffle, never gathered on the driver for a broadcast."""
    return df.hint("merge")


def event_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """The landing folder of event files as a stream, oldest files first."""
    return (
        spark.readStream.schema(EVENT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _earlier(spark: SparkSession, state: str, table: str, batch_id: int, dates: list | None = None) -> DataFrame | None:
    df = _read(spark, state, table)
    if df is None:
        return None
    df = df.where(F.col("batch_id") < batch_id)
    if dates is not None:
        df = df.where(F.col("date").isin(dates))
    return df


def _write(df: DataFrame, state: str, table: str, batch_id: int, partition: str | None = None) -> DataFrame:
    """Write a batch's rows under its own batch id (replacing a previous attempt)."""
    target = f"{state}/{table}/batch_id={batch_id}"
    fields = [f for f in STATE_SCHEMAS[table].fields if f.name != "batch_id"]
    df = df.select(*[f.name for f in fields])
    if partition == "end_date":
        # Sessions are few and small: a file or so per day, not one from every task.
        df = df.hint("rebalance", partition)
    writer = df.write.mode("overwrite")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(target)
    return df.sparkSession.read.schema(T.StructType(fields)).parquet(target)


def store_new_events(batch: DataFrame, state: str, batch_id: int) -> DataFrame:
    """Store the batch's events not stored before; returns them with their dates."""
    events = batch.select(*EVENT_COLUMNS).withColumns({"date": F.to_date("ts"), "arrival": F.to_date("received_at")})
    # One micro-batch spans few arrival dates; they bound what is read.
    arrivals = [r[0] for r in events.select("arrival").distinct().collect()]
    # Copies meet where the stored events are looked up, so the events move once.
    events = events.repartition("arrival", "event_id").distinct()
    earlier = _read(batch.sparkSession, state, "clean")
    if earlier is not None:
        earlier = earlier.where((F.col("batch_id") < batch_id) & F.col("arrival").isin(arrivals))
        events = events.join(_large(earlier.select("arrival", "event_id")), ["arrival", "event_id"], "left_anti")
    return _write(events, state, "clean", batch_id, "arrival").select(*EVENT_COLUMNS, "date")


def clean_events(spark: SparkSession, state: str) -> DataFrame:
    """The clean event table: every event once, all columns unchanged."""
    return _read(spark, state, "clean").select(*EVENT_COLUMNS)


def add_daily_increments(new_events: DataFrame, state: str, batch_id: int) -> None:
    spark = new_events.sparkSession
    dates = [r[0] for r in new_events.select("date").distinct().collect()]
    pairs = new_events.where(F.col("user_id").isNotNull()).select("date", "user_id").distinct()
    earlier = _earlier(spark, state, "pairs", batch_id, dates)
    if earlier is not None:
        pairs = pairs.join(_large(earlier.select("date", "user_id")), ["date", "user_id"], "left_anti")
    pairs = _write(pairs, state, "pairs", batch_id, "date")
    counts = new_events.groupBy("date").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_name") == "page_view").alias("page_views")
    )
    users = pairs.groupBy("date").agg(F.count(F.lit(1)).alias("users"))
    increments = counts.unionByName(users, allowMissingColumns=True).groupBy("date").agg(
        F.coalesce(F.sum("events"), F.lit(0)).alias("events"),
        F.coalesce(F.sum("page_views"), F.lit(0)).alias("page_views"),
        F.coalesce(F.sum("users"), F.lit(0)).alias("users"),
    )
    _write(increments, state, "daily", batch_id)


def daily_figures(spark: SparkSession, state: str) -> DataFrame:
    """Events, page views and users per date, summed over all batches."""
    return (
        _read(spark, state, "daily")
        .groupBy("date")
        .agg(
            F.sum("events").cast("bigint").alias("events"),
            F.sum("page_views").cast("bigint").alias("page_views"),
            F.sum("users").cast("bigint").alias("users"),
        )
        .orderBy("date")
    )


SESSION_COLUMNS = ["user_id", "session_start", "session_end", "events", "page_views", "source", "device", "engaged"]
_SUMMARY = [*SESSION_COLUMNS[:-1], "first_id", "purchase"]


def current_sessions(spark: SparkSession, state: str, before: int | None = None, ending_from=None) -> DataFrame | None:
    """Stored sessions not retired (merge on read), with their origin batch.

    Versions and retirements are partitioned by the day the session ends, so
    ``ending_from`` reads only sessions that end on or after that day.
    """
    versions = _read(spark, state, "sessions")
    if versions is None:
        return None
    if before is not None:
        versions = versions.where(F.col("batch_id") < before)
    if ending_from is not None:
        versions = versions.where(F.col("end_date") >= F.lit(ending_from))
    versions = versions.withColumnRenamed("batch_id", "origin")
    retired = _read(spark, state, "retired")
    if retired is not None:
        if before is not None:
            retired = retired.where(F.col("batch_id") < before)
        if ending_from is not None:
            retired = retired.where(F.col("end_date") >= F.lit(ending_from))
        versions = versions.join(
            _large(retired.select("user_id", "session_start", "origin")), ["user_id", "session_start", "origin"], "left_anti"
        )
    return versions


def merge_sessions(new_events: DataFrame, state: str, batch_id: int, gap_minutes: int = 30) -> None:
    """Merge the batch's events into the stored sessions.

    Adding events never splits a session; it extends sessions or joins
    neighbours whose distance falls within the gap.  So the new sessions are
    an interval merge of the batch's own segments with the stored sessions
    that lie within the gap of them.
    """
    spark = new_events.sparkSession
    gap = gap_minutes * 60 * 1_000_000
    # Kept, since they are needed three times and cutting the events is most of the work.
    segments = sessionize(new_events, gap_minutes, summary=True).withColumn("origin", F.lit(None).cast("int")).persist()
    earliest = segments.agg(F.min("session_start")).first()[0]
    if earliest is None and table_exists(spark, f"{state}/sessions"):
        segments.unpersist()
        return
    stored = None
    if earliest is not None:
        # Stored sessions near the batch end at most the gap before its earliest event.
        ending_from = (earliest - dt.timedelta(minutes=gap_minutes)).date()
        stored = current_sessions(spark, state, before=batch_id, ending_from=ending_from)
    if stored is not None:
        span = segments.groupBy("user_id").agg(
            F.min("session_start").alias("_lo"), F.max("session_end").alias("_hi")
        )
        near = (
            stored.join(_large(span), "user_id")
            .where(
                (micros("session_end") >= micros("_lo") - F.lit(gap))
                & (micros("session_start") <= micros("_hi") + F.lit(gap))
            )
            .select(*_SUMMARY, "origin", "end_date")
            .persist()
        )
        intervals = segments.select(*_SUMMARY, "origin").unionByName(near.drop("end_date"))
    else:
        near = None
        intervals = segments.select(*_SUMMARY, "origin")
    order = Window.partitionBy("user_id").orderBy("session_start", "first_id")
    reach = F.max(micros("session_end")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = reach.isNull() | ((micros("session_start") - reach) > gap)
    flagged = intervals.withColumn("_new", starts)
    flagged = flagged.withColumn(
        "_sid",
        F.max(F.when(F.col("_new"), micros("session_start"))).over(
            order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    first = F.struct("session_start", "first_id")
    merged = flagged.groupBy("user_id", "_sid").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
        F.sum("page_views").alias("page_views"),
        F.min_by("source", first).alias("source"),
        F.min_by("device", first).alias("device"),
        F.min_by("first_id", first).alias("first_id"),
        F.bool_or("purchase").alias("purchase"),
    ).drop("_sid")
    _write(merged.withColumn("end_date", F.to_date("session_end")), state, "sessions", batch_id, "end_date")
    if near is not None:
        _write(near, state, "retired", batch_id, "end_date")
        near.unpersist()
    segments.unpersist()


def sessions_table(spark: SparkSession, state: str) -> DataFrame:
    """The live sessions: the current version of every session."""
    current = current_sessions(spark, state)
    span = micros("session_end") - micros("session_start")
    engaged = (span > 10 * 1_000_000) | (F.col("page_views") >= 2) | F.col("purchase")
    return current.select(*SESSION_COLUMNS[:-1], engaged.alias("engaged"))


def run_event_stream(
    stream: DataFrame,
    state: str,
    checkpoint: str,
    daily: bool = False,
    sessions: bool = False,
    gap_minutes: int = 30,
    available_now: bool = True,
):
    """Start the event stream job; returns the streaming query.

    Every event is stored once and none is lost, however late it happened or
    its file landed (see ``store_new_events``).

    With ``available_now`` the query processes what has landed and stops,
    which suits scheduled runs; otherwise it keeps running.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        new_events = store_new_events(batch, state, batch_id)
        if daily:
            add_daily_increments(new_events, state, batch_id)
        if sessions:
            merge_sessions(new_events.drop("date"), state, batch_id, gap_minutes)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
