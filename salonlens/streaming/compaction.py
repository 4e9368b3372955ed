"""Folding the live sessions' log of written and retired versions into one current table.

The live job never changes what it wrote: a late event retires a session's version and writes a
longer one.  Readers of the log must drop what was retired; compacting does that once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salonlens.sources.warehouse import replace_table

SESSION_COLUMNS = ["user_id", "session_start", "session_end", "events", "page_views", "source", "device", "engaged"]


def current_versions(log: DataFrame) -> DataFrame:
    """The versions that are written and nowhere retired, once each, whatever the log's order.

    A table of current versions, which has no ``retired`` column, stays as it is.
    """
    if "retired" not in log.columns:
        log = log.withColumn("retired", F.lit(False))
    written = F.max(F.when(~F.col("retired"), F.struct(*SESSION_COLUMNS))).alias("session")
    versions = log.groupBy("version_id").agg(F.bool_or("retired").alias("gone"), written)
    return versions.where(~F.col("gone")).select("version_id", "session.*")


def compact(log: DataFrame, path: str) -> DataFrame:
    """Store the current versions at ``path``; the previous table goes only after a complete write."""
    replace_table(current_versions(log), path)
    return log.sparkSession.read.parquet(path)


CURRENT_VERSIONS_SQL = """
SELECT DISTINCT version_id, user_id, session_start, session_end, events, page_views, source, device, engaged
FROM session_versions WHERE NOT retired AND version_id NOT IN (SELECT version_id FROM session_versions WHERE retired)
"""
