"""Stored tables: replacing a table safely and appending to it.

Tables are Parquet folders under a warehouse folder on the cluster's shared
storage.  File-system calls go through Hadoop's ``FileSystem``, so the same
code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of a path and the path itself, for renames and checks."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _move(fs, source, target) -> bool:
    """Rename a folder; also true when a reader that met the same half-done swap has moved it already."""
    try:
        moved = fs.rename(source, target)
    except Py4JJavaError:
        moved = False
    return moved or (not fs.exists(source) and fs.exists(target))


def finish_swap(spark: SparkSession, path: str) -> None:
    """Complete a swap that stopped between its two renames.

    The new version was written whole before the old one was moved aside, so
    it is moved into place now.  Nothing happens while the table is there.
    """
    fs, target = hadoop_fs(spark, path)
    if fs.exists(target):
        return
    for old in fs.globStatus(hadoop_fs(spark, f"{path}.replaced-*")[1]) or []:
        run = old.getPath().getName().rsplit(".replaced-", 1)[1]
        staged = hadoop_fs(spark, f"{path}.staged-{run}")[1]
        if fs.exists(staged) and not _move(fs, staged, target):
            raise RuntimeError(f"could not move the new table into place: {path}")


def swap_in(spark: SparkSession, path: str, run: str) -> str:
    """Move the complete folder ``<path>.staged-<run>`` to ``path``; the old one is kept aside.

    Returns the path of the kept old version, or an empty string when there
    was none.  A stop at any moment leaves the old or the new version, which
    ``finish_swap`` puts in place.
    """
    fs, target = hadoop_fs(spark, path)
    _, staged = hadoop_fs(spark, f"{path}.staged-{run}")
    kept = ""
    if fs.exists(target):
        kept = f"{path}.replaced-{run}"
        if not fs.rename(target, hadoop_fs(spark, kept)[1]):
            raise RuntimeError(f"could not move the old table aside: {path}")
    if not _move(fs, staged, target):
        raise RuntimeError(f"could not move the new table into place: {path}")
    return kept


def table_exists(spark: SparkSession, path: str) -> bool:
    finish_swap(spark, path)
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    finish_swap(spark, path)
    return spark.read.parquet(path)


def replace_table(df: DataFrame, path: str) -> str:
    """Replace the table at ``path`` with ``df``; a failed write leaves the old one.

    The new rows are written completely to a staging folder next to the table
    first, then swapped in.  The old version is kept, as
    ``<path>.replaced-<run>``, for the operator to remove; its path is
    returned, or an empty string when there was none.
    """
    spark = df.sparkSession
    finish_swap(spark, path)
    run = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{path}.staged-{run}")
    return swap_in(spark, path, run)


def same_layout(left, right) -> bool:
    """Equal column names, types and order (nullability aside)."""
    return [(f.name, f.dataType) for f in left.fields] == [(f.name, f.dataType) for f in right.fields]


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a stored table whose columns must match exactly.

    Nothing is deduplicated: appending the same rows twice stores them twice.
    A missing table is created.
    """
    spark = df.sparkSession
    if table_exists(spark, path):
        stored = read_stored(spark, path).schema
        if not same_layout(stored, df.schema):
            raise ValueError(
                f"columns differ from the table at {path}: {df.schema.simpleString()} vs {stored.simpleString()}"
            )
    df.write.mode("append").parquet(path)


def store_tables(tables: dict[str, DataFrame], at_once: int = 8) -> None:
    """Replace several tables, by path, a few at a time; the first failure is raised at the end.

    Small tables take Spark little work but many steps one after the other, so writing
    them side by side keeps the executors busy.
    """
    with ThreadPoolExecutor(at_once) as pool:
        for write in [pool.submit(replace_table, df, path) for path, df in tables.items()]:
            write.result()
