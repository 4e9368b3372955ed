"""Loyalty member reports: activity status, growth, cities and the 360 view.

``as_of`` is the reporting day (it replaces "today"), so reports are
reproducible.  Every members row counts, repeated rows included.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salonlens.functions import exact_mean, money_sum, month_of, pct, round_half_even, round_half_up, signed_pct_label

DEFAULT_AS_OF = dt.date(2026, 6, 30)


def _day(as_of) -> F.Column:
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def member_activity(members: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Members counted as never active, active (bought within 365 days) or dormant."""
    status = (
        F.when(F.col("last_purchase").isNull(), "never_active")
        .when(F.datediff(_day(as_of), F.col("last_purchase")) <= 365, "active")
        .otherwise("dormant")
    )
    return members.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("members"))


def member_status_90d(members: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Members counted as dormant (no purchase in 90 days, or never) or active."""
    cutoff = F.date_sub(_day(as_of), 90)
    status = F.when(
        F.col("last_purchase").isNull() | (F.col("last_purchase") < cutoff), "dormant"
    ).otherwise("active")
    return members.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("members"))


def member_growth(members: DataFrame) -> DataFrame:
    """New signups per calendar month, months without signups absent."""
    return (
        members.where(F.col("signup_date").isNotNull())
        .groupBy(month_of("signup_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_members"))
        .orderBy("month")
    )


def member_growth_mom(members: DataFrame) -> DataFrame:
    """Monthly signups with the change against the previous month present.

    The window runs over the monthly aggregate (one row per month), so the
    single ordered partition stays small whatever the number of members.
    """
    by_month = Window.orderBy("month")
    growth = member_growth(members)
    previous = F.lag("new_members").over(by_month)
    change = round_half_even(pct(F.col("new_members") - previous, previous), 1)
    return growth.select("month", "new_members", change.alias("change_pct")).orderBy("month")


def member_growth_cumulative(members: DataFrame) -> DataFrame:
    """Monthly signups with the running total of members signed up so far."""
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        member_growth(members)
        .select("month", "new_members", F.sum("new_members").over(running).alias("cumulative"))
        .orderBy("month")
    )


def members_by_city(members: DataFrame) -> DataFrame:
    """Members per city (exact text), largest first."""
    return (
        members.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("members"))
        .orderBy(F.desc("members"), F.asc("city"))
    )


def signup_trend_7d(members: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Signups of the last seven days against the seven days before.

    With no signups in the earlier week the change is 100 when there are new
    signups and 0 otherwise.
    """
    day = _day(as_of)
    signup = F.col("signup_date")
    counts = members.agg(
        F.count_if((signup > F.date_sub(day, 7)) & (signup <= day)).alias("current"),
        F.count_if((signup > F.date_sub(day, 14)) & (signup <= F.date_sub(day, 7))).alias("previous"),
    )
    change = (
        F.when(F.col("previous") == 0, F.when(F.col("current") > 0, 100.0).otherwise(0.0))
        .otherwise(round_half_even(pct(F.col("current") - F.col("previous"), "previous"), 1))
    )
    return counts.withColumn("change_pct", change).withColumn(
        "label", signed_pct_label("change_pct")
    )


def customer_360_exact(members: DataFrame, deal_uses: DataFrame) -> DataFrame:
    """``customer_360`` with the revenue kept as an exact decimal.

    Deal uses are aggregated per customer before the join, so a customer with
    very many uses (the shared walk-in card) is reduced by partial
    aggregation on every executor and the join sees one row per customer on
    each side.
    """
    people = members.groupBy("customer_id").agg(F.min("city").alias("city"))
    uses = (
        deal_uses.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("date").alias("first_purchase"),
            F.max("date").alias("last_purchase"),
            money_sum("revenue").alias("_revenue"),
            F.count(F.lit(1)).alias("_uses"),
        )
    )
    return people.join(uses, "customer_id", "left").select(
        "customer_id",
        "city",
        "first_purchase",
        "last_purchase",
        F.coalesce("_revenue", F.lit(0).cast("decimal(28,2)")).alias("total_revenue"),
        F.coalesce("_uses", F.lit(0)).alias("deal_uses"),
    )


def customer_360(members: DataFrame, deal_uses: DataFrame) -> DataFrame:
    """One row per member: city, first and last deal use, revenue and uses."""
    return customer_360_exact(members, deal_uses).withColumn(
        "total_revenue", F.col("total_revenue").cast("double")
    )


def member_kpis(customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row of member figures over the customer 360 table."""
    revenue = F.col("total_revenue").cast("decimal(28,2)")
    return customers.agg(
        F.count(F.lit(1)).alias("members"),
        F.count("first_purchase").alias("members_with_purchase"),
        F.count_distinct("city").alias("cities"),
        F.count_if(F.col("last_purchase") >= F.date_sub(_day(as_of), 90)).alias("active_90d"),
        round_half_up(exact_mean(F.sum(revenue), F.count(revenue)), 2).cast("double").alias("mean_revenue"),
        round_half_up(exact_mean(F.sum("deal_uses"), F.count("deal_uses")), 2).cast("double").alias("mean_deal_uses"),
    )


# Reference SQL (DuckDB) for the tests, with the default reporting day.
MEMBER_ACTIVITY_SQL = """
SELECT CASE WHEN last_purchase IS NULL THEN 'never_active'
            WHEN date_diff('day', last_purchase, DATE '2026-06-30') <= 365 THEN 'active'
            ELSE 'dormant' END AS status,
       count(*) AS members
FROM members GROUP BY 1
"""

MEMBER_STATUS_90D_SQL = """
SELECT CASE WHEN last_purchase IS NULL OR last_purchase < DATE '2026-06-30' - INTERVAL 90 DAY
            THEN 'dormant' ELSE 'active' END AS status,
       count(*) AS members
FROM members GROUP BY 1
"""

MEMBER_GROWTH_SQL = """
SELECT CAST(date_trunc('month', signup_date) AS DATE) AS month, count(*) AS new_members
FROM members WHERE signup_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

MEMBER_GROWTH_MOM_SQL = """
SELECT month, new_members,
       CAST(round_even(CAST(100.0 * (new_members - lag(new_members) OVER (ORDER BY month))
                            / nullif(lag(new_members) OVER (ORDER BY month), 0) AS DECIMAL(38,9)), 1) AS DOUBLE) AS change_pct
FROM (SELECT CAST(date_trunc('month', signup_date) AS DATE) AS month, count(*) AS new_members
      FROM members WHERE signup_date IS NOT NULL GROUP BY 1)
ORDER BY month
"""

MEMBER_GROWTH_CUMULATIVE_SQL = """
SELECT month, new_members, CAST(sum(new_members) OVER (ORDER BY month) AS BIGINT) AS cumulative
FROM (SELECT CAST(date_trunc('month', signup_date) AS DATE) AS month, count(*) AS new_members
      FROM members WHERE signup_date IS NOT NULL GROUP BY 1)
ORDER BY month
"""

MEMBERS_BY_CITY_SQL = """
SELECT city, count(*) AS members FROM members WHERE city IS NOT NULL
GROUP BY city ORDER BY members DESC, city
"""

SIGNUP_TREND_7D_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE signup_date > DATE '2026-06-30' - 7 AND signup_date <= DATE '2026-06-30') AS current,
         count(*) FILTER (WHERE signup_date > DATE '2026-06-30' - 14 AND signup_date <= DATE '2026-06-30' - 7) AS previous
  FROM members
), p AS (
  SELECT current, previous,
         CASE WHEN previous = 0 THEN CASE WHEN current > 0 THEN 100.0 ELSE 0.0 END
              ELSE CAST(round_even(CAST(100.0 * (current - previous) / previous AS DECIMAL(38,9)), 1) AS DOUBLE) END AS change_pct
  FROM c
)
SELECT current, previous, CAST(change_pct AS DOUBLE) AS change_pct,
       CASE WHEN change_pct >= 0 THEN '+' ELSE '' END
       || regexp_replace(CAST(CAST(change_pct AS DECIMAL(38,1)) AS VARCHAR), '\\.0$', '') || '%' AS label
FROM p
"""

CUSTOMER_360_SQL = """
WITH people AS (SELECT customer_id, min(city) AS city FROM members GROUP BY customer_id),
uses AS (
  SELECT customer_id, min(date) AS first_purchase, max(date) AS last_purchase,
         sum(revenue) AS revenue, count(*) AS uses
  FROM deal_uses WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT p.customer_id, p.city, u.first_purchase, u.last_purchase,
       CAST(coalesce(u.revenue, 0) AS DOUBLE) AS total_revenue,
       CAST(coalesce(u.uses, 0) AS BIGINT) AS deal_uses
FROM people p LEFT JOIN uses u USING (customer_id)
"""

MEMBER_KPIS_SQL = """
WITH people AS (SELECT customer_id, min(city) AS city FROM members GROUP BY customer_id),
uses AS (
  SELECT customer_id, min(date) AS first_purchase, max(date) AS last_purchase,
         sum(revenue) AS revenue, count(*) AS uses
  FROM deal_uses WHERE customer_id IS NOT NULL GROUP BY customer_id
),
c AS (
  SELECT p.customer_id, p.city, u.first_purchase, u.last_purchase,
         coalesce(u.revenue, 0) AS total_revenue, coalesce(u.uses, 0) AS deal_uses
  FROM people p LEFT JOIN uses u USING (customer_id)
)
SELECT count(*) AS members, count(first_purchase) AS members_with_purchase,
       count(DISTINCT city) AS cities,
       count(*) FILTER (WHERE last_purchase >= DATE '2026-06-30' - 90) AS active_90d,
       CAST(round(CAST(avg(total_revenue) AS DECIMAL(38,9)), 2) AS DOUBLE) AS mean_revenue,
       CAST(round(CAST(avg(deal_uses) AS DECIMAL(38,9)), 2) AS DOUBLE) AS mean_deal_uses
FROM c
"""
