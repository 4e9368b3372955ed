"""Monthly marts kept current month by month.

New exports touch few months, so only these are computed again, from the stored rows of
these months.  A marts folder holds

* ``<mart>/run-<id>/part=<yyyy-MM>``: the months that one refresh wrote;
* ``snapshots/<number>``: which folder holds each month now, for all marts together;
* ``pending/<number>``: months that appended rows touched and snapshot ``<number>`` must refresh.

A refresh writes its months beside the old ones and then one new snapshot.  Readers follow the
latest snapshot, so they see all marts before or all marts after a refresh, and a refresh that
fails changes nothing: its months stay pending and the next one includes them.  Folders of
months that were replaced stay for readers still at work and for the operator to remove.  One
refresh runs at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salonlens.functions import month_of, parse_dmy
from salonlens.operators import appointments as appts
from salonlens.operators import coupons as cp
from salonlens.operators import members as mem
from salonlens.operators import revenue as rev
from salonlens.operators import social
from salonlens.plans.ingest import accepted_rows, append_files, kept_decisions, parse_once, stage_inputs
from salonlens.sources import read_table
from salonlens.sources.tables import INPUT_SCHEMAS, new_work_dir
from salonlens.sources.warehouse import hadoop_fs, read_stored


class Monthly(NamedTuple):
    """A monthly mart: its input table, the date its rows count by, and its report."""

    table: str
    date: str
    report: Callable[[DataFrame], DataFrame]


MONTHLY_MARTS = {
    "coupon_monthly": Monthly("coupons", "date", cp.coupon_monthly),
    "member_growth": Monthly("members", "signup_date", mem.member_growth),
    "revenue_monthly": Monthly("deal_uses", "date", rev.revenue_monthly),
    "social_monthly": Monthly("posts", "date", social.social_monthly),
    "appointments_monthly": Monthly("appointments", "date", appts.appointments_monthly),
}

_PLACES = "mart string, month date, folder string"


def _date(mart: Monthly) -> Column:
    # The coupons' date is the export's own text.
    return parse_dmy(mart.date) if mart.table == "coupons" else F.col(mart.date)


def in_months(date: Column, months: Iterable[dt.date | None]) -> Column:
    """Dates within any of the months; None stands for a missing date.

    Neighbouring months become one range, so a scan gets few comparisons to skip files by.
    """
    ranges: list[list[dt.date]] = []
    for month in sorted(m for m in months if m is not None):
        after = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1) if month < dt.date(9999, 12, 1) else dt.date.max
        if ranges and ranges[-1][1] == month:
            ranges[-1][1] = after
        else:
            ranges.append([month, after])
    found = [(date >= F.lit(first)) & ((date < F.lit(after)) | F.lit(after == dt.date.max)) for first, after in ranges]
    if None in months:
        found.append(date.isNull())
    return reduce(or_, found, F.lit(False))


def latest(spark: SparkSession, marts_dir: str) -> int | None:
    """The number of the latest snapshot, None before the first."""
    fs, folder = hadoop_fs(spark, f"{marts_dir}/snapshots")
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return max((int(name) for name in names if name.isdigit()), default=None)


def places(spark: SparkSession, marts_dir: str) -> DataFrame:
    """Where each mart's months are now: mart, month and folder."""
    number = latest(spark, marts_dir)
    if number is None:
        return spark.createDataFrame([], _PLACES)
    return spark.read.schema(_PLACES).parquet(f"{marts_dir}/snapshots/{number}")


def read_monthly(spark: SparkSession, marts_dir: str, name: str) -> DataFrame:
    """A monthly mart as its latest refresh left it."""
    # One row per month, so the list is bounded by the calendar.
    folders = [f"{marts_dir}/{r.folder}" for r in places(spark, marts_dir).where(F.col("mart") == name).collect()]
    mart = MONTHLY_MARTS[name]
    schema = mart.report(spark.createDataFrame([], INPUT_SCHEMAS[mart.table])).schema
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def refresh_months(spark: SparkSession, warehouse: str, marts_dir: str) -> int:
    """Compute all pending months again from the stored tables; returns the new snapshot's number.

    The first refresh of a folder computes every month.
    """
    before = latest(spark, marts_dir)
    number = 0 if before is None else before + 1
    pending_dir = f"{marts_dir}/pending/{number}"
    fs, folder = hadoop_fs(spark, pending_dir)
    touched: dict[str, set] = {name: set() for name in MONTHLY_MARTS}
    if before is not None and fs.exists(folder):
        for row in spark.read.schema("mart string, month date").parquet(f"{pending_dir}/*").distinct().collect():
            touched[row.mart].add(row.month)
    run, now = f"run-{uuid.uuid4().hex}", places(spark, marts_dir)
    for name, mart in MONTHLY_MARTS.items():
        months = touched[name]
        if before is not None and not months:
            continue
        rows = read_stored(spark, f"{warehouse}/{mart.table}")
        rows = rows if before is None else rows.where(in_months(_date(mart), months))
        part = F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("none"))
        target = f"{name}/{run}"
        mart.report(rows).withColumn("part", part).write.partitionBy("part").parquet(f"{marts_dir}/{target}")
        written = spark.read.schema("month date, part string").parquet(f"{marts_dir}/{target}")
        written = written.select(F.lit(name).alias("mart"), "month", F.concat(F.lit(f"{target}/part="), "part").alias("folder"))
        stay = (F.col("mart") != name) | ~in_months(F.col("month"), months)
        now = (now if before is None else now.where(F.coalesce(stay, F.lit(True)))).unionByName(written)
    staged = f"{marts_dir}/snapshots/staged-{run}"
    now.coalesce(1).write.parquet(staged)
    target = hadoop_fs(spark, f"{marts_dir}/snapshots/{number}")[1]
    if fs.exists(target) or not fs.rename(hadoop_fs(spark, staged)[1], target):
        raise RuntimeError(f"another refresh wrote snapshot {number} of {marts_dir}")
    return number


def append_and_refresh(spark: SparkSession, lines: DataFrame, warehouse: str, marts_dir: str) -> DataFrame:
    """Append accepted export files to the stored tables and refresh the months they touch.

    The touched months are stored before any row is appended, so they are refreshed by the next
    run if this one stops anywhere in between.  Returns the marts as ``monthly_values`` does.
    """
    before = latest(spark, marts_dir)
    if before is None:
        before = refresh_months(spark, warehouse, marts_dir)
    lines = parse_once(spark, lines)
    decisions = kept_decisions(spark, lines)
    touched = [
        accepted_rows(lines, decisions, mart.table).select(F.lit(name).alias("mart"), month_of(_date(mart)).alias("month")).distinct()
        for name, mart in MONTHLY_MARTS.items()
    ]
    reduce(DataFrame.unionByName, touched).write.parquet(f"{marts_dir}/pending/{before + 1}/{uuid.uuid4().hex}")
    append_files(spark, lines, warehouse, decisions)
    refresh_months(spark, warehouse, marts_dir)
    return monthly_values(spark, marts_dir)


def monthly_values(spark: SparkSession, marts_dir: str) -> DataFrame:
    """All monthly marts in one table: mart, month, measure, value, and whether the latest refresh computed the month."""
    number = latest(spark, marts_dir)
    now = places(spark, marts_dir)
    if number:
        earlier = spark.read.schema(_PLACES).parquet(f"{marts_dir}/snapshots/{number - 1}").select("folder", F.lit(False).alias("new"))
        now = now.join(earlier, "folder", "left")
    else:
        now = now.withColumn("new", F.lit(None).cast("boolean"))
    found = []
    for name in MONTHLY_MARTS:
        mart = read_monthly(spark, marts_dir, name)
        measures = [c for c in mart.columns if c != "month"]
        values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]))
        fresh = now.where(F.col("mart") == name).select(F.col("month").alias("_month"), F.coalesce("new", F.lit(True)).alias("refreshed"))
        rows = mart.select("month", values.alias("v")).join(fresh, F.col("month").eqNullSafe(F.col("_month")))
        found.append(rows.select(F.lit(name).alias("mart"), "month", "v.measure", "v.value", "refreshed"))
    return reduce(DataFrame.unionByName, found)


def mart_refresh_incremental(
    spark: SparkSession, data_dir: str, files: list[str] | None = None,
    warehouse: str | None = None, marts_dir: str | None = None,
) -> DataFrame:
    """Append newly arrived export files and refresh only the months of the monthly marts they touch.

    ``files`` names the files (default: all of ``export_lines``).  Without a warehouse, a fresh
    one is made from the data folder's input tables.
    """
    if warehouse is None:
        warehouse = new_work_dir(spark, "monthly-inputs")
        stage_inputs(spark, data_dir, warehouse, sorted({m.table for m in MONTHLY_MARTS.values()}))
    lines = read_table(spark, data_dir, "export_lines")
    if files is not None:
        lines = lines.where(F.col("file_name").isin(files))
    return append_and_refresh(spark, lines, warehouse, marts_dir or new_work_dir(spark, "monthly-marts"))
