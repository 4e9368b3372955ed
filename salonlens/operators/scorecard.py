"""Home-page figures: the latest month snapshot and the KPI scorecard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salonlens.functions import euro_label, signed_pct_label, thousands_label
from salonlens.functions.labels import MISSING_LABEL, plain_number
from salonlens.operators import appointments as appts
from salonlens.operators import members as mem
from salonlens.operators import newsletters as news
from salonlens.operators import revenue as rev


def _latest(monthly: DataFrame, count_col: str, measure: str) -> DataFrame:
    dated = monthly.where(F.col("month").isNotNull())
    return (
        dated.agg(F.max("month").alias("month"), F.max_by(count_col, "month").alias("count"))
        .where(F.col("month").isNotNull())
        .select(F.lit(measure).alias("measure"), "month", "count")
    )


def latest_month_snapshot(members: DataFrame, appointments: DataFrame) -> DataFrame:
    """The last month with signups and the last month with bookings."""
    signups = _latest(mem.member_growth(members), "new_members", "signups")
    bookings = _latest(appts.appointments_monthly(appointments), "bookings", "bookings")
    return signups.unionByName(bookings).withColumn("label", F.date_format("month", "MMMM yyyy"))


def kpi_scorecard(deal_uses: DataFrame, newsletters: DataFrame, appointments: DataFrame) -> DataFrame:
    """Five home figures, each with a value and its display label."""

    def row(df: DataFrame, metric: str, value: str, label) -> DataFrame:
        v = F.col(value).cast("double")
        return df.select(
            F.lit(metric).alias("metric"),
            v.alias("value"),
            F.coalesce(label(v), F.lit(MISSING_LABEL)).alias("label"),
        )

    def rate_label(v):
        return F.concat(plain_number(v), F.lit("%"))

    # The trend has at most one row; aggregating it always gives one (NULL when empty).
    trend = rev.revenue_trend(deal_uses).agg(F.max("change_pct").alias("change_pct"))
    parts = [
        row(rev.revenue_total(deal_uses), "revenue", "total_revenue", euro_label),
        row(trend, "revenue_trend", "change_pct", signed_pct_label),
        row(rev.customer_count(deal_uses), "customers", "unique_customers", thousands_label),
        row(news.newsletter_kpis(newsletters), "open_rate", "open_rate", rate_label),
        row(appts.appointment_total(appointments), "bookings", "bookings", thousands_label),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Reference SQL (DuckDB) for the tests.
LATEST_MONTH_SNAPSHOT_SQL = """
WITH s AS (SELECT CAST(date_trunc('month', signup_date) AS DATE) AS month, count(*) AS n
           FROM members WHERE signup_date IS NOT NULL GROUP BY 1),
b AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n
      FROM appointments WHERE date IS NOT NULL GROUP BY 1)
SELECT 'signups' AS measure, month, n AS count, strftime(month, '%B %Y') AS label
FROM s WHERE month = (SELECT max(month) FROM s)
UNION ALL
SELECT 'bookings', month, n, strftime(month, '%B %Y') FROM b WHERE month = (SELECT max(month) FROM b)
"""
