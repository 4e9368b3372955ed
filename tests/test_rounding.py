"""Means are rounded once: values just below a tie stay below it."""

import datetime as dt

from pyspark.sql import functions as F

from salonlens.operators import members, newsletters, revenue, social, web


def _customers(spark, rows, uses, total):
    day = dt.date(2026, 1, 1)
    one = F.col("id") == 0
    return spark.range(rows).select(
        F.lit("Town").alias("city"), F.lit(day).alias("first_purchase"), F.lit(day).alias("last_purchase"),
        F.when(one, uses).otherwise(F.lit(0) if uses == 1 else F.lit(1)).cast("long").alias("deal_uses"),
        F.when(one, total).otherwise(0).cast("double").alias("total_revenue"),
    )


def test_members_and_cities(spark):
    assert members.member_kpis(_customers(spark, 201, 1, 0)).first().mean_deal_uses == 0.0
    assert revenue.revenue_by_city(_customers(spark, 30_001, 2, 150)).first().revenue_per_customer == 0.0


def test_posts(spark):
    n = F.when(F.col("id") < 5_000, 1).otherwise(0).cast("long")
    zero = F.lit(0).cast("long")
    posts = spark.range(10_001).select(
        F.lit("video").alias("post_type"), n.alias("views"), *[zero.alias(c) for c in ("likes", "comments", "shares", "saves")]
    )
    assert social.post_type_performance(posts).first().mean_views == 0.0


def test_newsletters(spark):
    opens = F.when(F.col("id") < 10_000, 2).otherwise(F.when(F.col("id") < 20_000, 1).otherwise(0)).cast("long")
    zero = F.lit(0).cast("long")
    sends = spark.range(20_001).select(
        F.lit(dt.date(2026, 1, 1)).alias("date"), F.lit("x").alias("campaign"), F.lit(1000).cast("long").alias("sent"),
        opens.alias("opens"), *[zero.alias(c) for c in ("clicks", "bounces", "unsubscribers")],
    )
    assert newsletters.newsletter_summary(sends).first().mean_open_rate == 0.1


def test_users_of_small_and_large_days(spark):
    day = F.when(F.col("id") < 20, F.lit("2025-01-01")).otherwise(F.lit("2025-01-02")).cast("timestamp_ntz")
    events = spark.range(120_020).select(
        F.col("id").alias("event_id"), day.alias("ts"), F.col("id").alias("user_id"), F.lit("page_view").alias("event_name")
    )
    small, large = web.web_daily_users_approx(events).collect()
    assert small.users == 20 and abs(large.users / 120_000 - 1) < 0.03
