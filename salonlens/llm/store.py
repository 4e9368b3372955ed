"""Reading the inputs and storing what several steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salonlens.sources.tables import new_work_dir, table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, step: str) -> DataFrame:
    """Write a DataFrame to the cluster's shared folder and read it back.

    The rows are then fixed: a lost executor or a second reader does not compute them
    again, and steps that number rows see the same numbers each time.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, step)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
