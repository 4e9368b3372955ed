"""Dealing rows out for work that needs much memory per row."""

from pyspark.sql import DataFrame


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal keys in one partition, over all ``spark.sql.shuffle.partitions``.

    Adaptive execution would merge small partitions by their compressed size.  Where several
    sorts and aggregations follow in the same task, or rows multiply, that takes many times as
    much memory; with a given number of partitions they stay apart.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
