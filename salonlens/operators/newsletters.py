"""Newsletter reports.  Every rate is a percentage of the number sent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salonlens.functions import exact_mean, pct, round_half_even, round_half_up

COLUMNS = ["date", "campaign", "sent", "opens", "clicks", "bounces", "unsubscribers"]


def stage_newsletters(newsletters: DataFrame) -> DataFrame:
    """The staged table: each send with its seven reporting columns."""
    return newsletters.select(*COLUMNS)


def newsletter_rates(newsletters: DataFrame) -> DataFrame:
    """Per send: open, click, bounce and unsubscribe rates over sent, newest first."""

    def rate(c):
        return round_half_even(pct(c, "sent"), 1)

    return newsletters.select(
        "date",
        "campaign",
        "sent",
        rate("opens").alias("open_rate"),
        rate("clicks").alias("click_rate"),
        rate("bounces").alias("bounce_rate"),
        rate("unsubscribers").alias("unsubscribe_rate"),
    ).orderBy(F.desc_nulls_last("date"))


def newsletter_summary(newsletters: DataFrame) -> DataFrame:
    """Unweighted mean of the rounded open and click rates, with totals.

    The rates are whole tenths, so they are averaged as exact decimals and the
    mean does not depend on the order of the rows.
    """
    rates = newsletter_rates(newsletters).select("open_rate", "click_rate")
    raw = newsletters.select("sent", "clicks")

    def mean(c):
        return round_half_even(exact_mean(F.sum(F.col(c).cast("decimal(20,1)")), F.count(c)), 1).cast("double")

    rated = rates.agg(mean("open_rate").alias("mean_open_rate"), mean("click_rate").alias("mean_click_rate"))
    totals = raw.agg(F.sum("sent").alias("sent"), F.sum("clicks").alias("clicks"))
    both = rated.unionByName(totals, allowMissingColumns=True)
    return both.agg(
        F.max("mean_open_rate").alias("mean_open_rate"),
        F.max("mean_click_rate").alias("mean_click_rate"),
        F.max("sent").alias("sent"),
        F.max("clicks").alias("clicks"),
    )


def newsletter_kpis(newsletters: DataFrame) -> DataFrame:
    """The weighted open rate: all opens over all sent."""
    totals = newsletters.agg(F.sum("opens").alias("opens"), F.sum("sent").alias("sent"))
    return totals.select(round_half_up(pct("opens", "sent"), 1).alias("open_rate"))


def _ranked(newsletters: DataFrame, best_first: bool, k: int) -> DataFrame:
    rate = F.desc_nulls_last("open_rate") if best_first else F.asc_nulls_last("open_rate")
    return (
        newsletter_rates(newsletters)
        .select("date", "campaign", "open_rate", "click_rate")
        .orderBy(rate, F.desc_nulls_last("date"), F.asc_nulls_last("campaign"))
        .limit(k)
    )


def top_campaigns(newsletters: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` sends with the highest open rate."""
    return _ranked(newsletters, True, k)


def bottom_campaigns(newsletters: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` sends with the lowest open rate (missing rates last)."""
    return _ranked(newsletters, False, k)


def _rate_sql(c: str) -> str:
    return (
        f"CAST(round_even(CAST(100.0 * {c} / nullif(sent, 0) AS DECIMAL(38,9)), 1) AS DOUBLE)"
    )


# Reference SQL (DuckDB) for the tests.
STAGE_NEWSLETTERS_SQL = "SELECT date, campaign, sent, opens, clicks, bounces, unsubscribers FROM newsletters"

NEWSLETTER_RATES_SQL = f"""
SELECT date, campaign, sent, {_rate_sql('opens')} AS open_rate, {_rate_sql('clicks')} AS click_rate,
       {_rate_sql('bounces')} AS bounce_rate, {_rate_sql('unsubscribers')} AS unsubscribe_rate
FROM newsletters ORDER BY date DESC NULLS LAST
"""

NEWSLETTER_SUMMARY_SQL = f"""
WITH r AS (SELECT sent, clicks, {_rate_sql('opens')} AS o, {_rate_sql('clicks')} AS c FROM newsletters)
SELECT CAST(round_even(avg(CAST(o AS DECIMAL(20,1))), 1) AS DOUBLE) AS mean_open_rate,
       CAST(round_even(avg(CAST(c AS DECIMAL(20,1))), 1) AS DOUBLE) AS mean_click_rate,
       CAST(sum(sent) AS BIGINT) AS sent, CAST(sum(clicks) AS BIGINT) AS clicks
FROM r
"""

NEWSLETTER_KPIS_SQL = """
SELECT CAST(round(CAST(100.0 * sum(opens) / nullif(sum(sent), 0) AS DECIMAL(38,9)), 1) AS DOUBLE) AS open_rate
FROM newsletters
"""

TOP_CAMPAIGNS_SQL = f"""
SELECT date, campaign, {_rate_sql('opens')} AS open_rate, {_rate_sql('clicks')} AS click_rate
FROM newsletters ORDER BY open_rate DESC NULLS LAST, date DESC NULLS LAST, campaign NULLS LAST LIMIT 5
"""

BOTTOM_CAMPAIGNS_SQL = f"""
SELECT date, campaign, {_rate_sql('opens')} AS open_rate, {_rate_sql('clicks')} AS click_rate
FROM newsletters ORDER BY open_rate ASC NULLS LAST, date DESC NULLS LAST, campaign NULLS LAST LIMIT 5
"""
