"""A Spark session configured for the reports."""

from pyspark.sql import SparkSession


def get_session(app: str = "salonlens", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC time.

    Adaptive execution coalesces small shuffle partitions to its advisory
    size (not to the default parallelism), turns joins whose measured side is
    small into broadcast joins, and splits skewed join partitions at run time.
    """
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
