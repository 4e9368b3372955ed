"""Reporting marts: refresh, health check and the nightly batch job.

A mart is a report stored as a Parquet table under a marts folder.  The
refresh recomputes every mart from the current input tables in a fixed
order (``customer_360`` first among those that read it, which then read the
stored copy) and stops at the first failure; the health check reads each
mart back and collects failures instead of stopping.  Marts with a row per post are stored
unsorted; whoever shows them sorts what is shown.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salonlens.operators import appointments as appts
from salonlens.operators import coupons as cp
from salonlens.operators import ingest
from salonlens.operators import members as mem
from salonlens.operators import newsletters as news
from salonlens.operators import revenue as rev
from salonlens.operators import social
from salonlens.plans.ingest import load_exports, parse_once, stage_inputs
from salonlens.sources import read_table
from salonlens.sources.tables import new_work_dir
from salonlens.sources.warehouse import read_stored, replace_table

Loader = Callable[[str], DataFrame]

# The marts in refresh order.
MARTS = [
    "coupon_kpis", "coupon_monthly", "coupon_performance", "member_activity", "member_growth",
    "members_by_city", "customer_360", "member_kpis", "deal_performance", "deal_performance_signed",
    "revenue_by_segment", "stage_newsletters", "newsletter_kpis", "social_kpis", "social_monthly",
    "social_by_platform", "post_performance", "post_type_performance", "top_posts", "follower_series",
    "follower_growth", "revenue_total", "customer_count", "appointment_total", "revenue_by_city",
    "revenue_monthly", "customer_behaviour",
]


def mart_builders(inputs: Loader, stored: Loader, as_of) -> dict[str, Callable[[], DataFrame]]:
    """How each mart is computed from the inputs (and from marts stored before it)."""
    return {
        "coupon_kpis": lambda: cp.coupon_kpis(inputs("coupons")),
        "coupon_monthly": lambda: cp.coupon_monthly(inputs("coupons")),
        "coupon_performance": lambda: cp.coupon_performance(inputs("coupons")),
        "member_activity": lambda: mem.member_activity(inputs("members"), as_of),
        "member_growth": lambda: mem.member_growth(inputs("members")),
        "members_by_city": lambda: mem.members_by_city(inputs("members")),
        "customer_360": lambda: mem.customer_360(inputs("members"), inputs("deal_uses")),
        "member_kpis": lambda: mem.member_kpis(stored("customer_360"), as_of),
        "deal_performance": lambda: rev.deal_performance(inputs("deal_uses")),
        "deal_performance_signed": lambda: rev.deal_performance_signed(inputs("deal_uses")),
        "revenue_by_segment": lambda: rev.revenue_by_segment(inputs("receipts"), inputs("segments")),
        "stage_newsletters": lambda: news.stage_newsletters(inputs("newsletters")),
        "newsletter_kpis": lambda: news.newsletter_kpis(inputs("newsletters")),
        "social_kpis": lambda: social.social_kpis(inputs("posts")),
        "social_monthly": lambda: social.social_monthly(inputs("posts")),
        "social_by_platform": lambda: social.social_by_platform(inputs("posts")),
        "post_performance": lambda: social.post_performance(inputs("posts"), ordered=False),
        "post_type_performance": lambda: social.post_type_performance(inputs("posts")),
        "top_posts": lambda: social.top_posts(inputs("posts"), ordered=False),
        "follower_series": lambda: social.follower_series(inputs("followers")),
        "follower_growth": lambda: social.follower_growth(inputs("followers")),
        "revenue_total": lambda: rev.revenue_total(inputs("deal_uses")),
        "customer_count": lambda: rev.customer_count(inputs("deal_uses")),
        "appointment_total": lambda: appts.appointment_total(inputs("appointments")),
        "revenue_by_city": lambda: rev.revenue_by_city(stored("customer_360")),
        "revenue_monthly": lambda: rev.revenue_monthly(inputs("deal_uses")),
        "customer_behaviour": lambda: rev.customer_behaviour(inputs("deal_uses")),
    }


def folder_loader(spark: SparkSession, data_dir: str) -> Loader:
    return lambda name: read_table(spark, data_dir, name)


def warehouse_loader(spark: SparkSession, warehouse: str) -> Loader:
    return lambda name: read_stored(spark, f"{warehouse}/{name}")


def refresh(spark: SparkSession, inputs: Loader, marts_dir: str, as_of=mem.DEFAULT_AS_OF) -> DataFrame:
    """Write every mart in order, replacing its previous version; report row counts.

    A failing mart raises and stops the refresh; marts written before it
    keep their new contents.  Running twice gives the same marts.
    """
    stored = warehouse_loader(spark, marts_dir)
    builders = mart_builders(inputs, stored, as_of)
    for name in MARTS:
        replace_table(builders[name](), f"{marts_dir}/{name}")
    # Row counts of all stored marts, read from the Parquet footers in one job.
    counts = None
    for order, name in enumerate(MARTS):
        one = read_stored(spark, f"{marts_dir}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(order).alias("_order"), F.lit(name).alias("mart"), "rows"
        )
        counts = one if counts is None else counts.unionByName(one)
    return spark.createDataFrame(counts.orderBy("_order").drop("_order").collect(), "mart string, rows bigint")


def health(spark: SparkSession, marts_dir: str, marts: list[str] = MARTS) -> DataFrame:
    """Read one row of each mart; collect failures instead of stopping."""
    results = []
    for name in marts:
        try:
            df = read_stored(spark, f"{marts_dir}/{name}")
            df.limit(1).collect()
            fields = df.schema.fields
            types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
            results.append((name, True, len(fields), types))
        except Exception:  # a missing or unreadable mart is a finding, not a stop
            results.append((name, False, None, None))
    return spark.createDataFrame(results, "mart string, readable boolean, column_count bigint, column_types string")


def refresh_marts(spark: SparkSession, data_dir: str, as_of=mem.DEFAULT_AS_OF, marts_dir: str | None = None) -> DataFrame:
    """Refresh all marts from a data folder's input tables into ``marts_dir``."""
    marts_dir = marts_dir or new_work_dir(spark, "marts")
    return refresh(spark, folder_loader(spark, data_dir), marts_dir, as_of)


def mart_health(spark: SparkSession, data_dir: str, as_of=mem.DEFAULT_AS_OF, marts_dir: str | None = None) -> DataFrame:
    """Check the marts in ``marts_dir``; without one, refresh fresh marts first."""
    if marts_dir is None:
        marts_dir = new_work_dir(spark, "marts")
        refresh(spark, folder_loader(spark, data_dir), marts_dir, as_of).collect()
    return health(spark, marts_dir)


def nightly_refresh(spark: SparkSession, data_dir: str, as_of=mem.DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Import all exports, refresh all marts, then check their health.

    Till receipts and customer segments come from the data folder (they
    have no exports).  Returns one row per step and object: the import per
    file, the refresh per mart and the health per mart.
    """
    warehouse = warehouse or new_work_dir(spark, "nightly")
    lines = parse_once(spark, read_table(spark, data_dir, "export_lines"))
    load_exports(spark, lines, f"{warehouse}/inputs")
    stage_inputs(spark, data_dir, f"{warehouse}/inputs", ["receipts", "segments"])
    inputs = warehouse_loader(spark, f"{warehouse}/inputs")
    refreshed = refresh(spark, inputs, f"{warehouse}/marts", as_of)
    checked = health(spark, f"{warehouse}/marts")
    imported = ingest.import_report(lines).select(
        F.lit("import").alias("step"), F.col("file_name").alias("name"), F.col("data_rows").alias("rows"),
        (F.col("status") == "loaded").alias("ok"), F.col("status").alias("detail"),
    )
    marts = refreshed.select(
        F.lit("refresh").alias("step"), F.col("mart").alias("name"), "rows", F.lit(True).alias("ok"),
        F.lit(None).cast("string").alias("detail"),
    )
    checks = checked.select(
        F.lit("health").alias("step"), F.col("mart").alias("name"), F.col("column_count").alias("rows"),
        F.col("readable").alias("ok"), F.col("column_types").alias("detail"),
    )
    return imported.unionByName(marts).unionByName(checks)


__all__ = ["MARTS", "refresh", "health", "refresh_marts", "mart_health", "nightly_refresh"]
