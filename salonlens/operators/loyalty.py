"""How members keep using their deals: cohorts, monthly gains and losses, scores, and deals used together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salonlens.functions import month_of, pct, round_half_up
from salonlens.operators.members import customer_360_exact

# Codes of one customer that are paired with all its codes in one task.
PAIRED_AT_ONCE = 64
# Days after a purchase in which a member counts as an active buyer.
ACTIVE_DAYS = 90
# Scores of members and deals that a task holds at once.
SCORED_AT_ONCE = 1 << 20
# Distinct values that one task ranks.
RANKED_AT_ONCE = 1 << 16


def cohort_retention(members: DataFrame, deal_uses: DataFrame) -> DataFrame:
    """Per signup month and month since: how many of its members used a deal.

    A member's cohort is the month of its earliest signup.  Month 0 is always there; later
    months only with active members.
    """
    joined = members.where(F.col("signup_date").isNotNull()).groupBy("customer_id").agg(month_of(F.min("signup_date")).alias("cohort"))
    used = deal_uses.where(F.col("customer_id").isNotNull() & F.col("date").isNotNull())
    used = used.select("customer_id", month_of("date").alias("month")).distinct()
    since = 12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")
    active = joined.join(used, "customer_id").select("cohort", since.cast("bigint").alias("months_since")).where("months_since >= 0")
    active = active.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active_members"))
    sizes = joined.groupBy("cohort").agg(F.count(F.lit(1)).alias("members"))
    start = sizes.select("cohort", F.lit(0).cast("bigint").alias("months_since"), F.lit(0).cast("bigint").alias("active_members"))
    every = active.unionByName(start).groupBy("cohort", "months_since").agg(F.sum("active_members").alias("active_members"))
    return every.join(sizes, "cohort").select(
        "cohort", "months_since", "members", "active_members",
        round_half_up(pct("active_members", "members"), 1).alias("retention_pct"),
    )


def member_movements(members: DataFrame, deal_uses: DataFrame, first: str = "2023-01", last: str = "2026-06") -> DataFrame:
    """Per month from ``first`` to ``last``: buyers active at its end, kept, lost, won back and new.

    A purchase makes a member active at the few month ends that follow within ``ACTIVE_DAYS``,
    which are worked out in one row per member; a member's distinct dates are bounded by the calendar.
    """
    start, end = (F.to_date(F.lit(f"{month}-01")) for month in (first, last))
    month = F.expr("INTERVAL 1 MONTH")
    near = F.col("date").between(F.date_sub(F.add_months(start, -1), ACTIVE_DAYS), F.last_day(end))
    bought = deal_uses.where(F.col("date").isNotNull()).groupBy("customer_id").agg(
        F.min("date").alias("first_purchase"), F.collect_set(F.when(near, F.col("date"))).alias("dates")
    )
    bought = bought.join(members.select("customer_id").distinct(), "customer_id", "left_semi")

    def month_ends(date):
        until = F.date_add(date, ACTIVE_DAYS)
        return F.filter(F.sequence(month_of(date), month_of(until), month), lambda m: F.last_day(m) <= until)

    active = bought.select("first_purchase", F.array_distinct(F.flatten(F.transform("dates", month_ends))).alias("months"))
    # Being active at a month's end counts for that month and as the start of the next.
    following = F.transform("months", lambda m: F.add_months(m, 1))
    states = active.select("first_purchase", "months", F.explode(F.array_union("months", following)).alias("month"))
    states = states.select(
        "first_purchase", "month", F.array_contains("months", F.col("month")).alias("at_end"),
        F.array_contains("months", F.add_months("month", -1)).alias("at_start"),
    )
    new = F.col("first_purchase") >= F.col("month")
    gained = F.col("at_end") & ~F.col("at_start")
    counts = states.groupBy("month").agg(
        F.count_if("at_end").alias("active"),
        F.count_if(F.col("at_end") & F.col("at_start")).alias("kept"),
        F.count_if(~F.col("at_end")).alias("lost"),
        F.count_if(gained & ~new).alias("won_back"),
        F.count_if(gained & new).alias("first_time"),
    )
    months = members.sparkSession.range(1).select(F.explode(F.sequence(start, end, month)).alias("month"))
    return months.join(counts, "month", "left").na.fill(0).orderBy("month")


def member_rfm_scores(members: DataFrame, deal_uses: DataFrame) -> DataFrame:
    """Members with deal uses, scored 1 to 5 by last purchase, number of uses and revenue.

    A score is 1 and a fifth of the share of members with a lower value, in whole steps.  The four
    values at which it rises come from counts of distinct values, ranked in ranges of
    ``RANKED_AT_ONCE``, so members are neither sorted nor joined.
    """
    buyers = customer_360_exact(members, deal_uses).where("deal_uses > 0")
    # Whole numbers in the order of the values; no date comes before every date.
    values = {
        "recency": F.coalesce(F.unix_date("last_purchase").cast("bigint"), F.lit(-(2**40))),
        "frequency": F.col("deal_uses"),
        "revenue": (F.col("total_revenue") * 100).cast("bigint"),
    }
    each = buyers.select(F.inline(F.array(*(F.struct(F.lit(k).alias("measure"), v.alias("value")) for k, v in values.items()))))
    counts = each.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("range", F.floor(F.col("value") / RANKED_AT_ONCE))
    ranges = counts.groupBy("measure", "range").agg(F.sum("n").alias("held"))
    of_measure = Window.partitionBy("measure")
    ranges = ranges.select(
        "measure", "range", F.sum("held").over(of_measure).alias("total"),
        (F.sum("held").over(of_measure.orderBy("range")) - F.col("held")).alias("below"),
    )
    within = Window.partitionBy("measure", "range").orderBy("value")
    reached = counts.join(ranges, ["measure", "range"]).withColumn("reached", F.col("below") + F.sum("n").over(within))
    steps = [F.min(F.when(5 * F.col("reached") >= k * F.col("total"), F.col("value"))) for k in range(1, 5)]
    steps = reached.groupBy("measure").agg(F.array(*steps).alias("steps"))
    steps = steps.agg(F.map_from_entries(F.collect_list(F.struct("measure", "steps")))).scalar()
    scored = buyers.withColumn("steps", steps)

    def score(measure: str):
        passed = F.filter(F.col("steps")[measure], lambda step: step < values[measure])
        return (1 + F.size(passed)).cast("bigint").alias(f"{measure}_score")

    return scored.select(
        "customer_id", "last_purchase", "deal_uses", F.col("total_revenue").cast("double").alias("total_revenue"), *map(score, values)
    )


def deal_affinity(deal_uses: DataFrame) -> DataFrame:
    """Pairs of deals used by the same customers, with their lift.

    Each customer's codes are made distinct first.  A customer with very many codes (the shared
    walk-in card) is split: every part of its codes is paired with all of them in a task of its own.
    """
    code = F.col("pricing_code")
    used = deal_uses.where(F.col("customer_id").isNotNull() & code.isNotNull() & (code != ""))
    used = used.select("customer_id", code.alias("code")).distinct()
    parts = used.groupBy("customer_id").agg((1 + F.floor(F.count(F.lit(1)) / PAIRED_AT_ONCE)).alias("parts"))
    spread = used.join(parts, "customer_id")
    left = spread.select("customer_id", F.col("code").alias("code_a"), F.pmod(F.xxhash64("code"), "parts").alias("part"))
    every_part = F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)
    right = spread.select("customer_id", F.col("code").alias("code_b"), F.explode(every_part).alias("part"))
    both = left.join(right, ["customer_id", "part"]).where("code_a < code_b")
    both = both.groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("customers_both"))
    each = used.groupBy("code").agg(F.count(F.lit(1)).alias("customers"))
    total = used.agg(F.count_distinct("customer_id")).scalar()
    a = each.select(F.col("code").alias("code_a"), F.col("customers").alias("customers_a"))
    b = each.select(F.col("code").alias("code_b"), F.col("customers").alias("customers_b"))
    lift = F.col("customers_both").cast("double") * total / (F.col("customers_a") * F.col("customers_b"))
    return both.join(a, "code_a").join(b, "code_b").select(
        "code_a", "code_b", "customers_a", "customers_b", "customers_both", lift.alias("lift")
    )


def deal_recommendations(members: DataFrame, deal_uses: DataFrame, k: int = 5) -> DataFrame:
    """Per member the ``k`` deals it has not used that are most like those it has, best first.

    Two deals are alike as far as the same customers use both; a deal's score is the sum of its
    likeness to each of the member's deals.  Equal scores go to the deal with more customers, so
    newcomers get the most used deals.

    The likeness of the shop's deals is worked out first and sent to every task, which then scores
    its members one after another: what is shuffled is the deals used, not every deal's score.
    """
    code = F.col("pricing_code")
    used = deal_uses.where(code.isNotNull() & (code != "") & F.col("customer_id").isNotNull()).select("customer_id", code.alias("code")).distinct()
    customers = {r["code"]: r["customers"] for r in used.groupBy("code").agg(F.count(F.lit(1)).alias("customers")).toArrow().to_pylist()}
    deals = sorted(customers, key=lambda c: (-customers[c], c))
    likeness = F.col("customers_both") / F.sqrt(F.col("customers_a").cast("double") * F.col("customers_b"))
    pairs = deal_affinity(deal_uses).select("code_a", "code_b", likeness.alias("likeness")).toArrow()

    people = members.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    chosen = used.join(people, "customer_id", "left_semi").groupBy("customer_id").agg(F.collect_list("code").alias("codes"))
    every = people.join(chosen, "customer_id", "left").select("customer_id", F.coalesce("codes", F.array().cast("array<string>")).alias("codes"))
    return every.mapInPandas(
        _best_deals(deals, pairs.to_pandas(), k), "customer_id bigint, rank bigint, pricing_code string, score double"
    )


def _best_deals(deals: list[str], pairs: pd.DataFrame, k: int):
    """The scoring of batches of members, for ``deals`` in order of preference at equal scores."""
    places = {deal: i for i, deal in enumerate(deals)}
    a, b = (pairs[c].map(places).to_numpy(dtype=np.int64) for c in ("code_a", "code_b"))
    one, other, likeness = np.concatenate([a, b]), np.concatenate([b, a]), np.tile(pairs["likeness"].to_numpy(), 2)
    order = np.argsort(one, kind="stable")
    other, likeness, ends = other[order], likeness[order], np.searchsorted(one[order], np.arange(len(deals) + 1))
    names, n, k = np.array(deals, dtype=object), len(deals), min(k, len(deals))

    def best(batches):
        for batch in batches if k else ():
            # So many members at once that their scores take a few megabytes.
            for at in range(0, len(batch), step := 1 + SCORED_AT_ONCE // n):
                part = batch.iloc[at : at + step]
                own = [[places[deal] for deal in codes] for codes in part["codes"]]
                scores = np.zeros((len(part), n))
                for row, mine in zip(scores, own):
                    for i in mine:
                        row[other[ends[i] : ends[i + 1]]] += likeness[ends[i] : ends[i + 1]]
                # Rounded to 6 places; the small part keeps exact halves that the sum missed by its last bit.
                marks = np.floor(scores * 1e6 + 0.500001).astype(np.int64) * n + np.arange(n - 1, -1, -1)
                for row, mine in zip(marks, own):
                    row[mine] = -1
                top = np.sort(np.partition(marks, n - k)[:, n - k :])[:, ::-1]
                found = top >= 0
                yield pd.DataFrame({
                    "customer_id": np.repeat(part["customer_id"].to_numpy(), k).reshape(-1, k)[found],
                    "rank": np.tile(np.arange(1, k + 1), (len(part), 1))[found],
                    "pricing_code": names[n - 1 - top[found] % n],
                    "score": top[found] // n / 1e6,
                })

    return best


COHORT_RETENTION_SQL = """
WITH people AS (SELECT customer_id, date_trunc('month', min(signup_date))::DATE AS cohort FROM members
                WHERE signup_date IS NOT NULL GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS members FROM people GROUP BY cohort),
used AS (SELECT cohort, datediff('month', cohort, date) AS months_since, count(DISTINCT customer_id) AS active
         FROM people JOIN deal_uses USING (customer_id) WHERE date >= cohort GROUP BY ALL),
every AS (SELECT cohort, months_since FROM used UNION SELECT cohort, 0 FROM sizes)
SELECT cohort, months_since, members, coalesce(active, 0) AS active_members,
       CAST(round(CAST(100.0 * coalesce(active, 0) / members AS DECIMAL(38,9)), 1) AS DOUBLE) AS retention_pct
FROM every JOIN sizes USING (cohort) LEFT JOIN used USING (cohort, months_since)
"""

DEAL_AFFINITY_SQL = """
WITH used AS (SELECT DISTINCT customer_id, pricing_code AS code FROM deal_uses
              WHERE customer_id IS NOT NULL AND pricing_code <> ''),
each AS (SELECT code, count(*) AS customers FROM used GROUP BY code),
both_used AS (SELECT a.code AS code_a, b.code AS code_b, count(*) AS customers_both
              FROM used a JOIN used b ON a.customer_id = b.customer_id AND a.code < b.code GROUP BY ALL)
SELECT code_a, code_b, a.customers AS customers_a, b.customers AS customers_b, customers_both,
       customers_both * (SELECT count(DISTINCT customer_id) FROM used)::DOUBLE / (a.customers * b.customers) AS lift
FROM both_used JOIN each a ON a.code = code_a JOIN each b ON b.code = code_b
"""

DEAL_RECOMMENDATIONS_SQL = """
WITH used AS (SELECT DISTINCT customer_id, pricing_code AS code FROM deal_uses
              WHERE customer_id IS NOT NULL AND pricing_code <> ''),
each AS (SELECT code, count(*) AS customers FROM used GROUP BY code),
alike AS (SELECT a.code, b.code AS other, count(*) / sqrt(any_value(x.customers)::DOUBLE * any_value(y.customers)) AS likeness
          FROM used a JOIN used b ON a.customer_id = b.customer_id AND a.code <> b.code
          JOIN each x ON x.code = a.code JOIN each y ON y.code = b.code GROUP BY a.code, b.code),
sums AS (SELECT customer_id, other AS code, sum(likeness) AS score FROM used JOIN alike USING (code) GROUP BY ALL),
every AS (SELECT m.customer_id, e.code, e.customers, round(coalesce(score, 0), 6) AS score
          FROM (SELECT DISTINCT customer_id FROM members) m CROSS JOIN each e LEFT JOIN sums USING (customer_id, code)
          WHERE NOT EXISTS (SELECT 1 FROM used u WHERE u.customer_id = m.customer_id AND u.code = e.code))
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, customers DESC, code) AS rank, code AS pricing_code, score
FROM every QUALIFY rank <= 5
"""

MEMBER_MOVEMENTS_SQL = """
WITH months AS (SELECT CAST(m AS DATE) AS month, last_day(m) AS e, CAST(m AS DATE) - 1 AS s
                FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2026-06-01', INTERVAL 1 MONTH) AS t(m)),
bought AS (SELECT DISTINCT customer_id, date FROM deal_uses
           WHERE date IS NOT NULL AND customer_id IN (SELECT customer_id FROM members)),
states AS (SELECT month, customer_id, bool_or(date BETWEEN e - 90 AND e) AS at_end,
                  bool_or(date BETWEEN s - 90 AND s) AS at_start, bool_or(date <= s) AS earlier
           FROM months JOIN bought ON date <= e GROUP BY ALL)
SELECT month, count(*) FILTER (at_end) AS active, count(*) FILTER (at_end AND at_start) AS kept,
       count(*) FILTER (at_start AND NOT at_end) AS lost,
       count(*) FILTER (at_end AND NOT at_start AND earlier) AS won_back,
       count(*) FILTER (at_end AND NOT earlier) AS first_time
FROM months LEFT JOIN states USING (month) GROUP BY month ORDER BY month
"""

MEMBER_RFM_SCORES_SQL = """
WITH buyers AS (SELECT customer_id, max(date) AS last_purchase, count(*) AS deal_uses, coalesce(sum(revenue), 0) AS revenue
                FROM deal_uses WHERE customer_id IN (SELECT customer_id FROM members) GROUP BY customer_id)
SELECT customer_id, last_purchase, deal_uses, CAST(revenue AS DOUBLE) AS total_revenue,
       1 + 5 * (rank() OVER (ORDER BY last_purchase NULLS FIRST) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY deal_uses) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS revenue_score
FROM buyers
"""
