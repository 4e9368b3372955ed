"""Coupon reports: totals, months, codes and the per-code scorecard.

A coupons row is one coupon code on one day, with the text date of the export.
Totals skip NULLs; percentages are of the number sent.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salonlens.functions import money_sum, month_of, parse_dmy, pct, ratio, round_half_up


def _totals():
    return [
        F.sum("sent").alias("sent"),
        F.sum("redeemed").alias("redeemed"),
        F.sum("expired").alias("expired"),
        F.sum("outstanding").alias("outstanding"),
        money_sum("discount").alias("_discount"),
        money_sum("revenue").alias("_revenue"),
    ]


def _figures(prefix: str = "") -> list:
    """The reported totals, from summed columns whose names may have a prefix."""
    counts = [prefix + name for name in ("sent", "redeemed", "expired", "outstanding")]
    return [
        *counts,
        round_half_up(pct(prefix + "redeemed", prefix + "sent"), 1).alias(prefix + "redemption_pct"),
        F.round(prefix + "_discount", 2).cast("double").alias(prefix + "discount"),
        F.round(prefix + "_revenue", 2).cast("double").alias(prefix + "revenue"),
    ]


def _finish_totals(df: DataFrame, *keys: str) -> DataFrame:
    return df.select(*keys, *_figures())


def coupon_kpis(coupons: DataFrame) -> DataFrame:
    """One row of coupon totals and the redemption percentage."""
    return _finish_totals(coupons.agg(*_totals()))


def coupon_monthly(coupons: DataFrame) -> DataFrame:
    """Redeemed coupons and revenue per month of the day-first text date."""
    return (
        coupons.groupBy(month_of(parse_dmy("date")).alias("month"))
        .agg(F.sum("redeemed").alias("redeemed"), money_sum("revenue").alias("_revenue"))
        .select("month", "redeemed", F.round("_revenue", 2).cast("double").alias("revenue"))
        .orderBy(F.asc_nulls_last("month"))
    )


def coupon_performance(coupons: DataFrame) -> DataFrame:
    """Coupon totals per code and campaign, highest revenue first."""
    grouped = coupons.groupBy("coupon_code", "campaign").agg(*_totals())
    return _finish_totals(grouped, "coupon_code", "campaign").orderBy(
        F.desc_nulls_last("revenue"), F.asc_nulls_last("coupon_code"), F.asc_nulls_last("campaign")
    )


def coupon_code_normalised(coupons: DataFrame) -> DataFrame:
    """Totals per code as typed, beside those of all codes that differ only in outer blanks or case.

    Rows are summed per exact code first, so only the spellings of one code meet.
    """
    spelt = coupons.groupBy("coupon_code").agg(*_totals())
    spelt = spelt.withColumn("normal_code", F.upper(F.btrim("coupon_code", F.lit(" \t\r\n"))))
    alike = Window.partitionBy("normal_code")
    sums = {f"normal_{name}": F.sum(name).over(alike) for name in ("sent", "redeemed", "expired", "outstanding", "_discount", "_revenue")}
    spelt = spelt.withColumns({"spellings": F.count(F.lit(1)).over(alike), **sums})
    return spelt.select("coupon_code", "normal_code", "spellings", *_figures(), *_figures("normal_"))


def coupon_codes(coupons: DataFrame) -> DataFrame:
    """Distinct non-NULL coupon codes in binary text order."""
    return (
        coupons.select("coupon_code")
        .where(F.col("coupon_code").isNotNull())
        .distinct()
        .orderBy("coupon_code")
    )


def coupon_detail(coupons: DataFrame, code: str = "CP00001") -> DataFrame:
    """The dated rows of one coupon code (exact match), not aggregated."""
    return coupons.where(F.col("coupon_code") == F.lit(code)).select(
        F.col("date").alias("date_text"),
        parse_dmy("date").alias("date"),
        "redeemed",
        F.col("revenue").cast("double").alias("revenue"),
    )


def coupon_scorecard(coupons: DataFrame, code: str | None = None) -> DataFrame:
    """Per code: totals, shares of sent, and revenue and discount per redemption."""
    rows = coupons.where(F.col("coupon_code").isNotNull())
    if code is not None:
        rows = rows.where(F.col("coupon_code") == F.lit(code))
    if "discount" not in rows.columns:
        rows = rows.withColumn("discount", F.lit(None).cast("decimal(18,2)"))
    per_code = rows.groupBy("coupon_code").agg(
        F.coalesce(F.sum("sent"), F.lit(0)).alias("sent"),
        F.coalesce(F.sum("redeemed"), F.lit(0)).alias("redeemed"),
        F.coalesce(F.sum("outstanding"), F.lit(0)).alias("outstanding"),
        F.coalesce(money_sum("revenue"), F.lit(0)).cast("double").alias("revenue"),
        F.abs(money_sum("discount")).cast("double").alias("_discount"),
    )
    return per_code.select(
        "coupon_code",
        "sent",
        "redeemed",
        "outstanding",
        "revenue",
        F.when(F.col("sent") > 0, pct("redeemed", "sent")).alias("redeemed_pct"),
        F.when(F.col("sent") > 0, pct("outstanding", "sent")).alias("outstanding_pct"),
        F.when(F.col("redeemed") > 0, ratio("revenue", "redeemed")).alias("revenue_per_redemption"),
        F.when(F.col("redeemed") > 0, ratio("_discount", "redeemed")).alias("discount_per_redemption"),
    )


# Reference SQL (DuckDB) for the tests; tables are views named as the inputs.
COUPON_KPIS_SQL = """
SELECT CAST(sum(sent) AS BIGINT) AS sent, CAST(sum(redeemed) AS BIGINT) AS redeemed,
       CAST(sum(expired) AS BIGINT) AS expired, CAST(sum(outstanding) AS BIGINT) AS outstanding,
       CAST(round(CAST(100.0 * sum(redeemed) / nullif(sum(sent), 0) AS DECIMAL(38,9)), 1) AS DOUBLE) AS redemption_pct,
       CAST(round(sum(discount), 2) AS DOUBLE) AS discount,
       CAST(round(sum(revenue), 2) AS DOUBLE) AS revenue
FROM coupons
"""

COUPON_MONTHLY_SQL = """
SELECT CAST(date_trunc('month', CASE WHEN regexp_full_match(date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                                     THEN try_strptime(date, '%d-%m-%Y') END) AS DATE) AS month,
       CAST(sum(redeemed) AS BIGINT) AS redeemed,
       CAST(round(sum(revenue), 2) AS DOUBLE) AS revenue
FROM coupons GROUP BY 1 ORDER BY 1 NULLS LAST
"""

COUPON_PERFORMANCE_SQL = """
SELECT coupon_code, campaign,
       CAST(sum(sent) AS BIGINT) AS sent, CAST(sum(redeemed) AS BIGINT) AS redeemed,
       CAST(sum(expired) AS BIGINT) AS expired, CAST(sum(outstanding) AS BIGINT) AS outstanding,
       CAST(round(CAST(100.0 * sum(redeemed) / nullif(sum(sent), 0) AS DECIMAL(38,9)), 1) AS DOUBLE) AS redemption_pct,
       CAST(round(sum(discount), 2) AS DOUBLE) AS discount,
       CAST(round(sum(revenue), 2) AS DOUBLE) AS revenue
FROM coupons GROUP BY coupon_code, campaign
ORDER BY revenue DESC NULLS LAST, coupon_code NULLS LAST, campaign NULLS LAST
"""

COUPON_CODES_SQL = """
SELECT DISTINCT coupon_code FROM coupons WHERE coupon_code IS NOT NULL ORDER BY coupon_code
"""

COUPON_DETAIL_SQL = """
SELECT date AS date_text,
       CAST(CASE WHEN regexp_full_match(date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                 THEN try_strptime(date, '%d-%m-%Y') END AS DATE) AS date,
       redeemed, CAST(revenue AS DOUBLE) AS revenue
FROM coupons WHERE coupon_code = 'CP00001'
"""

COUPON_SCORECARD_SQL = """
SELECT coupon_code, sent, redeemed, outstanding, revenue,
       CASE WHEN sent > 0 THEN 100.0 * redeemed / sent END AS redeemed_pct,
       CASE WHEN sent > 0 THEN 100.0 * outstanding / sent END AS outstanding_pct,
       CASE WHEN redeemed > 0 THEN revenue / redeemed END AS revenue_per_redemption,
       CASE WHEN redeemed > 0 THEN abs_discount / redeemed END AS discount_per_redemption
FROM (
  SELECT coupon_code,
         CAST(coalesce(sum(sent), 0) AS BIGINT) AS sent,
         CAST(coalesce(sum(redeemed), 0) AS BIGINT) AS redeemed,
         CAST(coalesce(sum(outstanding), 0) AS BIGINT) AS outstanding,
         CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue,
         CAST(abs(sum(discount)) AS DOUBLE) AS abs_discount
  FROM coupons WHERE coupon_code IS NOT NULL GROUP BY coupon_code
)
"""

COUPON_CODE_NORMALISED_SQL = """
WITH c AS (SELECT *, upper(replace(trim(coupon_code, E' \\t\\r\\n'), 'ß', 'SS')) AS normal_code FROM coupons),
f AS (SELECT coupon_code, normal_code, grouping(coupon_code) AS whole, count(DISTINCT coupon_code) AS spellings,
             CAST(sum(sent) AS BIGINT) AS sent, CAST(sum(redeemed) AS BIGINT) AS redeemed,
             CAST(sum(expired) AS BIGINT) AS expired, CAST(sum(outstanding) AS BIGINT) AS outstanding,
             CAST(round(CAST(100.0 * sum(redeemed) / nullif(sum(sent), 0) AS DECIMAL(38,9)), 1) AS DOUBLE) AS redemption_pct,
             CAST(round(sum(discount), 2) AS DOUBLE) AS discount, CAST(round(sum(revenue), 2) AS DOUBLE) AS revenue
      FROM c GROUP BY GROUPING SETS ((coupon_code, normal_code), (normal_code)))
SELECT a.coupon_code, a.normal_code, greatest(b.spellings, 1) AS spellings,
       a.sent, a.redeemed, a.expired, a.outstanding, a.redemption_pct, a.discount, a.revenue,
       b.sent, b.redeemed, b.expired, b.outstanding, b.redemption_pct, b.discount, b.revenue
FROM f a JOIN f b ON a.normal_code IS NOT DISTINCT FROM b.normal_code WHERE a.whole = 0 AND b.whole = 1
"""
