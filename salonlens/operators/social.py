"""Social media reports: posts, platforms, months and followers.

A post's engagement is likes + comments + shares + saves; one missing part
makes it missing, while the post still adds its views.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salonlens.functions import exact_mean, month_of, parse_dmy, pct, round_half_even, round_half_up


def engagement() -> F.Column:
    return F.col("likes") + F.col("comments") + F.col("shares") + F.col("saves")


def _rate(eng, views) -> F.Column:
    return round_half_up(pct(eng, views), 2)


def social_kpis(posts: DataFrame) -> DataFrame:
    """One row: views, engagement, engagement rate, mean watch time and skip rate."""
    totals = posts.agg(
        F.sum("views").alias("views"),
        F.sum(engagement()).alias("engagement"),
        F.avg("watch_time").alias("mean_watch_time"),
        F.avg("skip_rate").alias("mean_skip_rate"),
    )
    return totals.select(
        "views", "engagement", _rate("engagement", "views").alias("engagement_rate"),
        "mean_watch_time", "mean_skip_rate",
    )


def social_monthly(posts: DataFrame) -> DataFrame:
    """Views and engagement per month; a text date is read day first."""
    date = F.col("date")
    if isinstance(posts.schema["date"].dataType, T.StringType):
        date = parse_dmy(date)
    return (
        posts.groupBy(month_of(date).alias("month"))
        .agg(F.sum("views").alias("views"), F.sum(engagement()).alias("engagement"))
        .orderBy(F.asc_nulls_last("month"))
    )


def social_by_platform(posts: DataFrame) -> DataFrame:
    """Posts, views, engagement and rate per platform, most viewed first."""
    grouped = posts.groupBy("platform").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("views").alias("views"),
        F.sum(engagement()).alias("engagement"),
    )
    return grouped.withColumn("engagement_rate", _rate("engagement", "views")).orderBy(
        F.desc_nulls_last("views"), F.asc_nulls_last("platform")
    )


def post_performance(posts: DataFrame, ordered: bool = True) -> DataFrame:
    """Every post with its engagement and rate, best rate first unless order does not matter."""
    rated = (
        posts.select(
            "date", "platform", "post_type", "title", "views", "likes", "comments", "shares", "saves",
            engagement().alias("engagement"),
        )
        .withColumn("engagement_rate", _rate("engagement", "views"))
    )
    return rated.orderBy(F.desc_nulls_last("engagement_rate")) if ordered else rated


def post_type_performance(posts: DataFrame) -> DataFrame:
    """Per post type: counts, sums, engagement, rate and rounded means."""
    kind = F.col("post_type")
    grouped = (
        posts.where(kind.isNotNull() & (kind != ""))
        .groupBy("post_type")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            *[F.sum(c).alias(c) for c in ("views", "likes", "comments", "shares", "saves")],
            F.sum(engagement()).alias("engagement"),
            exact_mean(F.sum("views"), F.count("views")).alias("_mean_views"),
            exact_mean(F.sum(engagement()), F.count(engagement())).alias("_mean_engagement"),
        )
    )
    return grouped.select(
        "post_type", "posts", "views", "likes", "comments", "shares", "saves", "engagement",
        _rate("engagement", "views").alias("engagement_rate"),
        round_half_up("_mean_views", 0).cast("double").alias("mean_views"),
        round_half_up("_mean_engagement", 0).cast("double").alias("mean_engagement"),
    ).orderBy(F.desc_nulls_last("engagement_rate"), F.asc("post_type"))


def top_posts(posts: DataFrame, ordered: bool = True) -> DataFrame:
    """All posts with engagement, ordered by views unless order does not matter (no limit)."""
    found = posts.select("date", "platform", "post_type", "title", "views", engagement().alias("engagement"))
    return found.orderBy(F.desc_nulls_last("views")) if ordered else found


def post_lookup(posts: DataFrame, n: int = 1) -> DataFrame:
    """The n-th newest post's measures, labelled ``title (dd-mm-yyyy)``.

    Spark keeps only the first ``n`` rows of each partition before merging,
    so the lookup never sorts the whole table on one executor.
    """
    ordered = posts.orderBy(
        F.desc_nulls_last("date"), F.asc_nulls_last("title"), F.asc_nulls_last("platform"), F.desc_nulls_last("views")
    )
    label = F.concat(F.col("title"), F.lit(" ("), F.date_format("date", "dd-MM-yyyy"), F.lit(")"))
    return ordered.limit(n).offset(n - 1).select(
        label.alias("label"), "views", "likes", "comments", "shares", "saves", engagement().alias("engagement")
    )


def follower_series(followers: DataFrame) -> DataFrame:
    """The follower snapshots, by date then platform."""
    return followers.select("date", "platform", "followers").orderBy("date", F.asc_nulls_last("platform"))


def follower_growth(followers: DataFrame) -> DataFrame:
    """Per platform: the peak count (shown as current) and peak minus lowest."""
    return followers.groupBy("platform").agg(
        F.max("followers").alias("current_followers"),
        (F.max("followers") - F.min("followers")).alias("growth"),
    )


def follower_share(followers: DataFrame) -> DataFrame:
    """Each platform's share of all current followers (unrounded).

    The share window runs over the per-platform aggregate.
    """
    growth = follower_growth(followers).select("platform", "current_followers")
    total = F.sum("current_followers").over(Window.partitionBy())
    return growth.withColumn("share_pct", pct("current_followers", total))


def follower_trend_30d(followers: DataFrame, days: int = 30) -> DataFrame:
    """Per platform: latest count against the latest count ``days`` or more older.

    A date with several counts takes the largest.  Everything runs on the
    per platform-and-day aggregate, which is bounded by the calendar.
    """
    daily = (
        followers.where(F.col("followers").isNotNull())
        .groupBy("platform", "date")
        .agg(F.max("followers").alias("followers"))
    )
    latest = daily.groupBy("platform").agg(
        F.max("date").alias("last_date"), F.max_by("followers", "date").alias("latest_followers")
    )
    earlier = (
        daily.join(latest.select("platform", "last_date"), "platform")
        .where(F.col("date") <= F.date_sub("last_date", days))
        .groupBy("platform")
        .agg(F.max("date").alias("reference_date"), F.max_by("followers", "date").alias("previous_followers"))
    )
    return latest.join(earlier, "platform", "left").select(
        "platform",
        "last_date",
        "latest_followers",
        "reference_date",
        "previous_followers",
        round_half_even(
            pct(F.col("latest_followers") - F.col("previous_followers"), "previous_followers"), 1
        ).alias("change_pct"),
    )


_ENG = "(likes + comments + shares + saves)"


def _rate_sql(eng: str, views: str) -> str:
    return f"CAST(round(CAST(100.0 * {eng} / nullif({views}, 0) AS DECIMAL(38,9)), 2) AS DOUBLE)"


# Reference SQL (DuckDB) for the tests.
SOCIAL_KPIS_SQL = f"""
SELECT CAST(sum(views) AS BIGINT) AS views, CAST(sum({_ENG}) AS BIGINT) AS engagement,
       {_rate_sql(f'sum({_ENG})', 'sum(views)')} AS engagement_rate,
       avg(watch_time) AS mean_watch_time, avg(skip_rate) AS mean_skip_rate
FROM posts
"""

SOCIAL_MONTHLY_SQL = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, CAST(sum(views) AS BIGINT) AS views,
       CAST(sum({_ENG}) AS BIGINT) AS engagement
FROM posts GROUP BY 1 ORDER BY 1 NULLS LAST
"""

SOCIAL_BY_PLATFORM_SQL = f"""
SELECT platform, count(*) AS posts, CAST(sum(views) AS BIGINT) AS views,
       CAST(sum({_ENG}) AS BIGINT) AS engagement,
       {_rate_sql(f'sum({_ENG})', 'sum(views)')} AS engagement_rate
FROM posts GROUP BY platform ORDER BY views DESC NULLS LAST, platform NULLS LAST
"""

POST_PERFORMANCE_SQL = f"""
SELECT date, platform, post_type, title, views, likes, comments, shares, saves,
       {_ENG} AS engagement, {_rate_sql(_ENG, 'views')} AS engagement_rate
FROM posts ORDER BY engagement_rate DESC NULLS LAST
"""

POST_TYPE_PERFORMANCE_SQL = f"""
SELECT post_type, count(*) AS posts, CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(comments) AS BIGINT) AS comments, CAST(sum(shares) AS BIGINT) AS shares,
       CAST(sum(saves) AS BIGINT) AS saves, CAST(sum({_ENG}) AS BIGINT) AS engagement,
       {_rate_sql(f'sum({_ENG})', 'sum(views)')} AS engagement_rate,
       CAST(round(CAST(avg(views) AS DECIMAL(38,9)), 0) AS DOUBLE) AS mean_views,
       CAST(round(CAST(avg({_ENG}) AS DECIMAL(38,9)), 0) AS DOUBLE) AS mean_engagement
FROM posts WHERE post_type IS NOT NULL AND post_type <> ''
GROUP BY post_type ORDER BY engagement_rate DESC NULLS LAST, post_type
"""

TOP_POSTS_SQL = f"""
SELECT date, platform, post_type, title, views, {_ENG} AS engagement
FROM posts ORDER BY views DESC NULLS LAST
"""

POST_LOOKUP_SQL = f"""
SELECT title || ' (' || strftime(date, '%d-%m-%Y') || ')' AS label,
       views, likes, comments, shares, saves, {_ENG} AS engagement
FROM posts
ORDER BY date DESC NULLS LAST, title NULLS LAST, platform NULLS LAST, views DESC NULLS LAST
LIMIT 1
"""

FOLLOWER_SERIES_SQL = "SELECT date, platform, followers FROM followers ORDER BY date, platform NULLS LAST"

FOLLOWER_GROWTH_SQL = """
SELECT platform, max(followers) AS current_followers, max(followers) - min(followers) AS growth
FROM followers GROUP BY platform
"""

FOLLOWER_SHARE_SQL = """
SELECT platform, current_followers,
       100.0 * current_followers / nullif(sum(current_followers) OVER (), 0) AS share_pct
FROM (SELECT platform, max(followers) AS current_followers FROM followers GROUP BY platform)
"""

FOLLOWER_TREND_30D_SQL = """
WITH d AS (
  SELECT platform, date, max(followers) AS f FROM followers WHERE followers IS NOT NULL GROUP BY 1, 2
), l AS (
  SELECT platform, max(date) AS last_date, arg_max(f, date) AS latest_followers FROM d GROUP BY 1
), e AS (
  SELECT d.platform, max(d.date) AS reference_date, arg_max(d.f, d.date) AS previous_followers
  FROM d JOIN l ON d.platform = l.platform WHERE d.date <= l.last_date - 30 GROUP BY 1
)
SELECT l.platform, l.last_date, l.latest_followers, e.reference_date, e.previous_followers,
       CAST(round_even(CAST(100.0 * (l.latest_followers - e.previous_followers)
                            / nullif(e.previous_followers, 0) AS DECIMAL(38,9)), 1) AS DOUBLE) AS change_pct
FROM l LEFT JOIN e ON l.platform = e.platform
"""
