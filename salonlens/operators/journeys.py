"""What brings web users in and what they leave behind, across their sessions.

Both reports look along a user's time line: for a purchase, back to the session that brought
the buyer in; for a filled cart, ahead to the next purchase.  ``carried`` does this without
bringing a whole user into one task, so one very active user does not hold up the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salonlens.operators.web import NOT_SET, _sessions_sql, micros

DIRECT = "(direct)"
_DAY = 24 * 60 * 60 * 1_000_000
# Users' time lines are cut into stretches of so many days.
_STRETCH = 7 * _DAY


def carried(rows: DataFrame, *values: str) -> DataFrame:
    """Replace each value by the greatest one of the same user at or before the row's place ``at``.

    ``rows`` has user_id, at (a whole number) and the values, which are NULL in rows that only
    ask.  Rows meet per user and week; from week to week only one row each is carried on, so
    what comes together per user is bounded by the calendar.
    """
    rows = rows.withColumn("_week", F.floor(F.col("at") / F.lit(_STRETCH)))
    weeks = rows.groupBy("user_id", "_week").agg(*[F.max(v).alias(f"_own_{v}") for v in values])
    earlier = Window.partitionBy("user_id").orderBy("_week").rowsBetween(Window.unboundedPreceding, -1)
    weeks = weeks.select("user_id", "_week", *[F.max(f"_own_{v}").over(earlier).alias(f"_before_{v}") for v in values])
    # Ordered without a row frame, so rows at the same place see each other.
    so_far = Window.partitionBy("user_id", "_week").orderBy("at")
    found = {v: F.greatest(F.max(v).over(so_far), F.col(f"_before_{v}")) for v in values}
    others = [c for c in rows.columns if c not in (*values, "_week")]
    return rows.join(weeks, ["user_id", "_week"]).select(*others, *[c.alias(v) for v, c in found.items()])


def _user_events(events: DataFrame, *names: str) -> DataFrame:
    chosen = events.where(F.col("event_name").isin(*names))
    return chosen.select("event_id", "user_id", "ts", "event_name").distinct().withColumn("at", micros())


def purchase_attribution(events: DataFrame, sessions: DataFrame, lookback_days: int = 90) -> DataFrame:
    """Purchases, buyers and assisted purchases per source that last brought the buyer in.

    A purchase is credited to the buyer's latest session with a named source: the one it
    happened in, or an earlier one that started within ``lookback_days`` (``assisted``).
    Without such a session, or without a user, it goes to ``(direct)``.
    """
    source = F.col("source")
    named = source.isNotNull() & (F.btrim(source, F.lit(" ")) != "") & ~source.isin(DIRECT, NOT_SET)
    start = micros("session_start")
    visits = sessions.where(F.col("user_id").isNotNull()).select(
        "user_id", start.alias("at"), start.alias("visit"), F.when(named, F.struct(start.alias("start"), "source")).alias("named")
    )
    purchases = _user_events(events, "purchase")
    buys = purchases.where(F.col("user_id").isNotNull()).select("user_id", "at", F.lit(True).alias("purchase"))
    known = carried(visits.unionByName(buys, allowMissingColumns=True), "visit", "named").where("purchase")
    same = F.col("named.start") == F.col("visit")
    credited = same | (F.col("named.start") >= F.col("at") - F.lit(lookback_days * _DAY))
    known = known.select("user_id", F.when(credited, F.col("named.source")).alias("source"), (credited & ~same).alias("assisted"))
    unknown = purchases.where(F.col("user_id").isNull()).select("user_id")
    return (
        known.unionByName(unknown, allowMissingColumns=True)
        .groupBy(F.coalesce("source", F.lit(DIRECT)).alias("source"))
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.count_distinct("user_id").alias("buyers"),
            F.count_if(F.coalesce("assisted", F.lit(False))).alias("assisted"),
        )
    )


def abandoned_carts(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Sessions that left a filled cart behind, how far they came, and the user's next purchase.

    Only what follows a session's last purchase counts: adding, buying and adding again leaves
    a cart with one article, adding and then buying leaves none.
    """
    visit = F.struct("session_start", "session_end")
    visits = sessions.where(F.col("user_id").isNotNull()).select("user_id", micros("session_start").alias("at"), visit.alias("visit"))
    steps = _user_events(events.where(F.col("user_id").isNotNull()), "add_to_cart", "begin_checkout", "purchase")
    steps = carried(visits.unionByName(steps, allowMissingColumns=True), "visit").where(F.col("event_id").isNotNull())
    steps = steps.withColumn("step", F.struct("at", "event_id"))
    bought = F.col("event_name") == "purchase"
    last = steps.where(bought).groupBy("user_id", "visit").agg(F.max("step").alias("bought"))
    added = F.col("event_name") == "add_to_cart"
    carts = (
        steps.where(~bought)
        .join(last, ["user_id", "visit"], "left")
        .where(F.col("bought").isNull() | (F.col("step") > F.col("bought")))
        .groupBy("user_id", "visit")
        .agg(
            F.count_if(added).alias("cart_adds"),
            F.max(F.when(added, F.col("ts"))).alias("last_added_at"),
            F.bool_or(F.col("event_name") == "begin_checkout").alias("checkout_started"),
        )
        .where("cart_adds > 0")
    )
    # Looking ahead is looking back along the negated time line.
    buys = _user_events(events.where(F.col("user_id").isNotNull()), "purchase")
    buys = buys.select("user_id", (-F.col("at")).alias("at"), F.struct((-F.col("at")).alias("order"), "ts").alias("next"))
    carts = carts.withColumn("at", -micros("visit.session_end") - 1)
    return carried(carts.unionByName(buys, allowMissingColumns=True), "next").where("cart_adds > 0").select(
        "user_id", "visit.session_start", "cart_adds", "last_added_at", "checkout_started", F.col("next.ts").alias("recovered_at")
    )


PURCHASE_ATTRIBUTION_SQL = f"""
WITH ev AS (SELECT * FROM web_events), {_sessions_sql("TRUE")},
bought AS (SELECT DISTINCT event_id, user_id, ts FROM web_events WHERE event_name = 'purchase'),
own AS (SELECT b.*, (SELECT max(session_start) FROM sess s WHERE s.user_id = b.user_id AND s.session_start <= b.ts) AS visit FROM bought b),
credit AS (
  SELECT o.event_id, any_value(o.user_id) AS user_id, any_value(visit) AS visit,
         max(session_start) AS start, arg_max(source, session_start) AS source
  FROM own o LEFT JOIN sess s ON s.user_id = o.user_id AND s.session_start <= o.ts
       AND (s.session_start = o.visit OR s.session_start >= o.ts - INTERVAL 2160 HOUR)
       AND trim(s.source, ' ') <> '' AND s.source NOT IN ('(direct)', '(not set)')
  GROUP BY o.event_id
)
SELECT coalesce(source, '(direct)') AS source, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
       count(*) FILTER (WHERE start <> visit) AS assisted
FROM credit GROUP BY 1
"""

ABANDONED_CARTS_SQL = f"""
WITH ev AS (SELECT * FROM web_events), {_sessions_sql("TRUE")},
placed AS (SELECT n.*, first_value(ts) OVER (PARTITION BY user_id, sid ORDER BY ts, event_id) AS session_start,
                  max(CASE WHEN event_name = 'purchase' THEN (ts, event_id) END) OVER (PARTITION BY user_id, sid) AS bought
           FROM n),
carts AS (SELECT user_id, session_start, count(*) FILTER (WHERE event_name = 'add_to_cart') AS cart_adds,
                 max(ts) FILTER (WHERE event_name = 'add_to_cart') AS last_added_at,
                 bool_or(event_name = 'begin_checkout') AS checkout_started
          FROM placed WHERE bought IS NULL OR (ts, event_id) > bought GROUP BY ALL)
SELECT c.*, (SELECT min(ts) FROM placed p WHERE p.user_id = c.user_id AND p.session_start > c.session_start
                    AND p.event_name = 'purchase') AS recovered_at
FROM carts c WHERE cart_adds > 0
"""
