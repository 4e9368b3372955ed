"""Member-deal revenue: deal performance, totals, cities, months, segments.

A deal_uses row is one use of a personal member deal at the till.  Money is
summed exactly as decimals and rounded once at the end.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salonlens.functions import exact_mean, money_sum, month_of, pct, round_half_even, round_half_up


def revenue_total(deal_uses: DataFrame) -> DataFrame:
    """Total revenue of all deal uses."""
    return deal_uses.agg(money_sum("revenue").cast("double").alias("total_revenue"))


def customer_count(deal_uses: DataFrame) -> DataFrame:
    """Number of distinct customers that used a member deal."""
    return deal_uses.agg(F.count_distinct("customer_id").alias("unique_customers"))


def revenue_monthly(deal_uses: DataFrame) -> DataFrame:
    """Deal revenue per calendar month of use."""
    return (
        deal_uses.where(F.col("date").isNotNull())
        .groupBy(month_of("date").alias("month"))
        .agg(money_sum("revenue").alias("_revenue"))
        .select("month", F.round("_revenue", 2).cast("double").alias("revenue"))
        .orderBy("month")
    )


def revenue_trend(deal_uses: DataFrame) -> DataFrame:
    """Last month's revenue against the month before it that is present.

    A single month has no previous revenue and a change of 0.  The ordered
    window runs over the monthly aggregate only.
    """
    months = revenue_monthly(deal_uses)
    order = Window.orderBy("month")
    ranked = months.select(
        "month",
        "revenue",
        F.lag("revenue").over(order).alias("previous_revenue"),
        F.count(F.lit(1)).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_n"),
    )
    change = F.when(F.col("_n") == 1, F.lit(0.0)).otherwise(
        round_half_even(pct(F.col("revenue") - F.col("previous_revenue"), "previous_revenue"), 1)
    )
    return (
        ranked.withColumn("change_pct", change)
        .withColumn(
            "direction",
            F.when(F.col("change_pct") >= 0, "up").when(F.col("change_pct") < 0, "down"),
        )
        .orderBy(F.desc("month"))
        .limit(1)
        .drop("_n")
    )


def customer_behaviour(deal_uses: DataFrame) -> DataFrame:
    """Unique, one-time (one use) and returning (two or more uses) customers."""
    per_customer = (
        deal_uses.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("uses"))
    )
    return per_customer.agg(
        F.count(F.lit(1)).alias("unique_customers"),
        F.count_if(F.col("uses") == 1).alias("one_time_customers"),
        F.count_if(F.col("uses") >= 2).alias("returning_customers"),
    )


def retention_split(deal_uses: DataFrame) -> DataFrame:
    """One-time and returning customers as two rows, with the returning share."""
    behaviour = customer_behaviour(deal_uses)
    share = round_half_even(pct("returning_customers", "unique_customers"), 1)
    return behaviour.select(
        F.inline(
            F.array(
                F.struct(F.lit("one_time").alias("customer_type"), F.col("one_time_customers").alias("customers"), share.alias("retention_pct")),
                F.struct(F.lit("returning").alias("customer_type"), F.col("returning_customers").alias("customers"), share.alias("retention_pct")),
            )
        )
    )


def _deal_rows(deal_uses: DataFrame) -> DataFrame:
    code = F.col("pricing_code")
    return deal_uses.where(code.isNotNull() & (code != ""))


def _deal_order(df: DataFrame) -> DataFrame:
    return df.orderBy(
        F.desc_nulls_last("revenue"), F.asc_nulls_last("pricing_code"), F.asc_nulls_last("category")
    )


def deal_performance(deal_uses: DataFrame) -> DataFrame:
    """Uses, revenue, absolute discount and revenue per use per deal code and category."""
    grouped = _deal_rows(deal_uses).groupBy("pricing_code", "category").agg(
        F.count(F.lit(1)).alias("uses"),
        money_sum("revenue").alias("_revenue"),
        F.abs(money_sum("discount")).alias("_discount"),
    )
    return _deal_order(
        grouped.select(
            "pricing_code",
            "category",
            "uses",
            F.round("_revenue", 2).cast("double").alias("revenue"),
            F.round("_discount", 2).cast("double").alias("discount"),
            F.round(F.col("_revenue") / F.col("uses"), 2).cast("double").alias("revenue_per_use"),
        )
    )


def deal_performance_signed(deal_uses: DataFrame) -> DataFrame:
    """Deal performance with missing amounts as 0 and the discount's sign kept."""
    zero = F.lit(0).cast("decimal(18,2)")
    grouped = _deal_rows(deal_uses).groupBy("pricing_code", "category").agg(
        F.count(F.lit(1)).alias("uses"),
        money_sum(F.coalesce("revenue", zero)).alias("_revenue"),
        money_sum(F.coalesce("discount", zero)).alias("_discount"),
    )
    return _deal_order(
        grouped.select(
            "pricing_code",
            "category",
            "uses",
            F.round("_revenue", 2).cast("double").alias("revenue"),
            F.round("_discount", 2).cast("double").alias("discount"),
            F.round(F.col("_revenue") / F.col("uses"), 2).cast("double").alias("revenue_per_use"),
        )
    )


def deal_totals(performance: DataFrame) -> DataFrame:
    """Totals over the deal performance table (its amounts are 2-place values)."""
    return performance.agg(
        F.bround(F.sum(F.col("revenue").cast("decimal(18,2)")), 2).cast("double").alias("total_revenue"),
        F.sum("uses").alias("total_uses"),
        F.bround(F.abs(F.sum(F.col("discount").cast("decimal(18,2)"))), 2).cast("double").alias("total_discount"),
    )


def revenue_by_city(customers: DataFrame) -> DataFrame:
    """Customers, revenue and revenue per customer per city, over members with a deal use."""
    revenue = F.col("total_revenue").cast("decimal(28,2)")
    grouped = (
        customers.where((F.col("deal_uses") > 0) & F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum(revenue).alias("_revenue"))
    )
    return grouped.select(
        "city",
        "customers",
        round_half_up("_revenue", 2).cast("double").alias("revenue"),
        round_half_up(exact_mean("_revenue", "customers"), 2).cast("double").alias("revenue_per_customer"),
    )


def top_cities(customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cities with most deal revenue."""
    return revenue_by_city(customers).orderBy(F.desc_nulls_last("revenue"), F.asc("city")).limit(k)


def revenue_by_segment(receipts: DataFrame, segments: DataFrame) -> DataFrame:
    """Till revenue per customer segment; receipts without a segment form NULL.

    Receipts are summed per customer before the join, so a customer with a
    huge number of receipts becomes one row (partial aggregation absorbs the
    skew), and a customer with two segment rows counts in both, as a row-level
    left join would.
    """
    per_id = receipts.groupBy("id").agg(money_sum("revenue").alias("_revenue"))
    paired = per_id.join(segments.select("id", "segment"), "id", "left")
    return paired.groupBy("segment").agg(F.sum("_revenue").cast("double").alias("revenue"))


# Reference SQL (DuckDB) for the tests.
REVENUE_TOTAL_SQL = "SELECT CAST(sum(revenue) AS DOUBLE) AS total_revenue FROM deal_uses"

CUSTOMER_COUNT_SQL = "SELECT count(DISTINCT customer_id) AS unique_customers FROM deal_uses"

REVENUE_MONTHLY_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, CAST(round(sum(revenue), 2) AS DOUBLE) AS revenue
FROM deal_uses WHERE date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

REVENUE_TREND_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, CAST(round(sum(revenue), 2) AS DOUBLE) AS revenue
  FROM deal_uses WHERE date IS NOT NULL GROUP BY 1
), r AS (
  SELECT month, revenue, lag(revenue) OVER (ORDER BY month) AS previous_revenue,
         row_number() OVER (ORDER BY month) AS n
  FROM m
), c AS (
  SELECT month, revenue, previous_revenue,
         CASE WHEN n = 1 THEN 0.0
              ELSE CAST(round_even(CAST(100.0 * (revenue - previous_revenue) / nullif(previous_revenue, 0) AS DECIMAL(38,9)), 1) AS DOUBLE) END AS change_pct
  FROM r
)
SELECT month, revenue, previous_revenue, CAST(change_pct AS DOUBLE) AS change_pct,
       CASE WHEN change_pct >= 0 THEN 'up' WHEN change_pct < 0 THEN 'down' END AS direction
FROM c ORDER BY month DESC LIMIT 1
"""

CUSTOMER_BEHAVIOUR_SQL = """
SELECT count(*) AS unique_customers, count(*) FILTER (WHERE n = 1) AS one_time_customers,
       count(*) FILTER (WHERE n >= 2) AS returning_customers
FROM (SELECT customer_id, count(*) AS n FROM deal_uses WHERE customer_id IS NOT NULL GROUP BY 1)
"""

RETENTION_SPLIT_SQL = """
WITH b AS (
  SELECT count(*) AS u, count(*) FILTER (WHERE n = 1) AS one, count(*) FILTER (WHERE n >= 2) AS ret
  FROM (SELECT customer_id, count(*) AS n FROM deal_uses WHERE customer_id IS NOT NULL GROUP BY 1)
)
SELECT 'one_time' AS customer_type, one AS customers,
       CAST(round_even(CAST(100.0 * ret / nullif(u, 0) AS DECIMAL(38,9)), 1) AS DOUBLE) AS retention_pct FROM b
UNION ALL
SELECT 'returning', ret, CAST(round_even(CAST(100.0 * ret / nullif(u, 0) AS DECIMAL(38,9)), 1) AS DOUBLE) FROM b
"""

DEAL_PERFORMANCE_SQL = """
SELECT pricing_code, category, count(*) AS uses,
       CAST(round(sum(revenue), 2) AS DOUBLE) AS revenue,
       CAST(round(abs(sum(discount)), 2) AS DOUBLE) AS discount,
       CAST(round(CAST(sum(revenue) / count(*) AS DECIMAL(38,9)), 2) AS DOUBLE) AS revenue_per_use
FROM deal_uses WHERE pricing_code IS NOT NULL AND pricing_code <> ''
GROUP BY pricing_code, category
ORDER BY revenue DESC NULLS LAST, pricing_code NULLS LAST, category NULLS LAST
"""

DEAL_PERFORMANCE_SIGNED_SQL = """
SELECT pricing_code, category, count(*) AS uses,
       CAST(round(sum(coalesce(revenue, 0)), 2) AS DOUBLE) AS revenue,
       CAST(round(sum(coalesce(discount, 0)), 2) AS DOUBLE) AS discount,
       CAST(round(CAST(sum(coalesce(revenue, 0)) / count(*) AS DECIMAL(38,9)), 2) AS DOUBLE) AS revenue_per_use
FROM deal_uses WHERE pricing_code IS NOT NULL AND pricing_code <> ''
GROUP BY pricing_code, category
ORDER BY revenue DESC NULLS LAST, pricing_code NULLS LAST, category NULLS LAST
"""

DEAL_TOTALS_SQL = """
WITH p AS (
  SELECT round(sum(revenue), 2) AS revenue, count(*) AS uses, round(abs(sum(discount)), 2) AS discount
  FROM deal_uses WHERE pricing_code IS NOT NULL AND pricing_code <> ''
  GROUP BY pricing_code, category
)
SELECT CAST(round_even(sum(revenue), 2) AS DOUBLE) AS total_revenue, CAST(sum(uses) AS BIGINT) AS total_uses,
       CAST(round_even(abs(sum(discount)), 2) AS DOUBLE) AS total_discount
FROM p
"""

_CUSTOMERS_CTE = """
WITH people AS (SELECT customer_id, min(city) AS city FROM members GROUP BY customer_id),
uses AS (SELECT customer_id, sum(revenue) AS revenue, count(*) AS uses
         FROM deal_uses WHERE customer_id IS NOT NULL GROUP BY customer_id),
c AS (SELECT p.city, coalesce(u.revenue, 0) AS total_revenue, coalesce(u.uses, 0) AS deal_uses
      FROM people p LEFT JOIN uses u USING (customer_id))
"""

REVENUE_BY_CITY_SQL = _CUSTOMERS_CTE + """
SELECT city, count(*) AS customers, CAST(round(sum(total_revenue), 2) AS DOUBLE) AS revenue,
       CAST(round(CAST(sum(total_revenue) / count(*) AS DECIMAL(38,9)), 2) AS DOUBLE) AS revenue_per_customer
FROM c WHERE deal_uses > 0 AND city IS NOT NULL GROUP BY city
"""

TOP_CITIES_SQL = _CUSTOMERS_CTE + """
SELECT city, count(*) AS customers, CAST(round(sum(total_revenue), 2) AS DOUBLE) AS revenue,
       CAST(round(CAST(sum(total_revenue) / count(*) AS DECIMAL(38,9)), 2) AS DOUBLE) AS revenue_per_customer
FROM c WHERE deal_uses > 0 AND city IS NOT NULL GROUP BY city
ORDER BY revenue DESC NULLS LAST, city LIMIT 10
"""

REVENUE_BY_SEGMENT_SQL = """
SELECT s.segment, CAST(sum(r.revenue) AS DOUBLE) AS revenue
FROM receipts r LEFT JOIN segments s ON r.id = s.id
GROUP BY s.segment
"""
