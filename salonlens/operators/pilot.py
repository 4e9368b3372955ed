"""Before/after comparison of the website pilot.

Each event in either period is tagged with its period and the event log is
scanned once; sessions are built per period (the period is part of the
session key), so each period's figures equal the web reports run on that
period alone.  The periods are compared unnormalised (30 against 32 days).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salonlens.functions import pct, round_half_even
from salonlens.functions.labels import plain_number
from salonlens.operators.web import FUNNEL_STEPS, as_date, in_range, kpis_by, _finish_kpis, sessionize

# The pilot's periods: dates on ts, both ends included.
BEFORE = (dt.date(2025, 4, 28), dt.date(2025, 5, 27))
AFTER = (dt.date(2025, 5, 28), dt.date(2025, 6, 28))

# The events whose change the pilot reports, then mobile sessions.
LIFT_EVENTS = ["add_to_cart", "begin_checkout", "purchase"]
MOBILE = "mobile_sessions"


def tag_periods(events: DataFrame, before=BEFORE, after=AFTER) -> DataFrame:
    """Events of either period with a ``period`` column ('before' or 'after')."""
    b0, b1 = as_date(before[0]), as_date(before[1])
    a0, a1 = as_date(after[0]), as_date(after[1])
    period = F.when(in_range(b0, b1), "before").when(in_range(a0, a1), "after")
    return events.where(in_range(b0, b1) | in_range(a0, a1)).withColumn("period", period)


def period_sessions(tagged: DataFrame, sessions: DataFrame | None = None) -> DataFrame:
    """The sessions of each period, unless they are built already."""
    return sessionize(tagged, keys=("period",)) if sessions is None else sessions


def _period_order() -> F.Column:
    return F.when(F.col("period") == "before", 0).otherwise(1)


def _periods(spark, before, after) -> DataFrame:
    rows = []
    for name, (s, e) in (("before", before), ("after", after)):
        s, e = as_date(s), as_date(e)
        rows.append((name, (e - s).days + 1))
    return spark.createDataFrame(rows, "period string, days bigint")


def pilot_kpis(events: DataFrame, before=BEFORE, after=AFTER, sessions: DataFrame | None = None) -> DataFrame:
    """Users, sessions, page views and engagement rate per period, with its days."""
    tagged = tag_periods(events, before, after)
    parts = kpis_by(tagged, period_sessions(tagged, sessions), ["period"])
    periods = _periods(events.sparkSession, before, after)
    figures = _finish_kpis(parts.unionByName(periods.select("period"), allowMissingColumns=True), ["period"])
    return (
        periods.join(figures, "period")
        .select("period", "days", "users", "sessions", "page_views", "engagement_rate")
        .orderBy(_period_order())
    )


def _funnel(tagged: DataFrame) -> DataFrame:
    return (
        tagged.where(F.col("event_name").isin(FUNNEL_STEPS))
        .groupBy("period", "event_name")
        .agg(F.count_distinct("event_id").alias("events"))
    )


def pilot_funnels(events: DataFrame, before=BEFORE, after=AFTER) -> DataFrame:
    """Funnel step event counts per period, largest first."""
    return _funnel(tag_periods(events, before, after)).orderBy(
        _period_order(), F.desc("events"), F.asc("event_name")
    )


def pilot_devices(events: DataFrame, before=BEFORE, after=AFTER, sessions: DataFrame | None = None) -> DataFrame:
    """Sessions per device and period, with the device's share of the period."""
    tagged = tag_periods(events, before, after)
    per_device = (
        period_sessions(tagged, sessions)
        .groupBy("period", "device")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    total = F.sum("sessions").over(Window.partitionBy("period"))
    return per_device.withColumn("share_pct", pct("sessions", total))


def pilot_daily(events: DataFrame, before=BEFORE, after=AFTER, sessions: DataFrame | None = None) -> DataFrame:
    """Sessions per start date in each period."""
    tagged = tag_periods(events, before, after)
    return (
        period_sessions(tagged, sessions)
        .groupBy("period", F.to_date("session_start").alias("date"))
        .agg(F.count(F.lit(1)).alias("sessions"))
        .orderBy(_period_order(), "date")
    )


def _lift_counts(events: DataFrame, before, after, sessions: DataFrame | None) -> DataFrame:
    """(metric, before, after): the three event counts and mobile sessions.

    Event counts are NULL when the event has no row in a period; mobile
    sessions are 0 then.
    """
    tagged = tag_periods(events, before, after)
    steps = (
        _funnel(tagged)
        .where(F.col("event_name").isin(LIFT_EVENTS))
        .select(F.col("event_name").alias("metric"), "period", F.col("events").alias("value"))
    )
    mobile = (
        period_sessions(tagged, sessions)
        .where(F.col("device") == "mobile")
        .groupBy("period")
        .agg(F.count(F.lit(1)).alias("value"))
        .select(F.lit(MOBILE).alias("metric"), "period", "value")
    )
    metrics = events.sparkSession.createDataFrame(
        [(m,) for m in [*LIFT_EVENTS, MOBILE]], "metric string"
    )
    rows = steps.unionByName(mobile).unionByName(metrics, allowMissingColumns=True)
    pivot = rows.groupBy("metric").agg(
        F.max(F.when(F.col("period") == "before", F.col("value"))).alias("before"),
        F.max(F.when(F.col("period") == "after", F.col("value"))).alias("after"),
    )
    is_mobile = F.col("metric") == MOBILE
    return pivot.select(
        "metric",
        F.when(is_mobile, F.coalesce("before", F.lit(0))).otherwise(F.col("before")).alias("before"),
        F.when(is_mobile, F.coalesce("after", F.lit(0))).otherwise(F.col("after")).alias("after"),
        F.when(is_mobile, 3).otherwise(F.array_position(F.array(*[F.lit(m) for m in LIFT_EVENTS]), F.col("metric")) - 1).alias("_order"),
    )


def pilot_lift(events: DataFrame, before=BEFORE, after=AFTER, sessions: DataFrame | None = None) -> DataFrame:
    """Change from before to after for three events and mobile sessions, labelled."""
    counts = _lift_counts(events, before, after, sessions)
    change = round_half_even(pct(F.col("after") - F.col("before"), "before"), 1)
    missing_event = (F.col("metric") != MOBILE) & (F.col("before").isNull() | F.col("after").isNull())
    label = (
        F.when(missing_event, F.lit("0%"))
        .when(F.col("change_pct").isNull(), F.lit(None))
        .otherwise(F.concat(F.when(F.col("change_pct") > 0, "+").otherwise(""), plain_number("change_pct"), F.lit("%")))
    )
    return (
        counts.withColumn("change_pct", change)
        .withColumn("label", label)
        .orderBy("_order")
        .select("metric", "before", "after", "change_pct", "label")
    )


def pilot_conclusion(events: DataFrame, before=BEFORE, after=AFTER, sessions: DataFrame | None = None) -> DataFrame:
    """The same four changes with missing counts as 0 and a divisor of at least 1."""
    counts = _lift_counts(events, before, after, sessions).select(
        "metric", F.coalesce("before", F.lit(0)).alias("before"), F.coalesce("after", F.lit(0)).alias("after"), "_order"
    )
    change = round_half_even(
        F.lit(100.0) * (F.col("after") - F.col("before")) / F.greatest(F.col("before"), F.lit(1)), 1
    )
    label = F.concat(F.when(F.col("change_pct") >= 0, "+").otherwise(""), plain_number("change_pct"), F.lit("%"))
    return (
        counts.withColumn("change_pct", change)
        .withColumn("label", label)
        .orderBy("_order")
        .select("metric", "before", "after", "change_pct", "label")
    )


def pilot_significance(events: DataFrame, before=BEFORE, after=AFTER) -> DataFrame:
    """Whether visits led to cart, checkout and purchase more or less often, or chance explains it.

    Chance is judged by user, since one user's visits resemble each other: the standard error adds
    up what each user contributes to the change.  Users are summed up before they are compared, so
    a client with a large share of all visits is one row.  Figures that need a visit in a period
    without any are NULL.
    """
    sessions = sessionize(tag_periods(events, before, after), keys=("period",), holds=tuple(LIFT_EVENTS))
    visits = F.when(F.col("device") == "mobile", F.array(F.lit("all"), F.lit("mobile"))).otherwise(F.array(F.lit("all")))
    periods = {"1": F.col("period") == "before", "2": F.col("period") == "after"}
    users = sessions.withColumn("visits", F.explode(visits)).groupBy("user_id", "visits").agg(
        *[F.count_if(inside).alias(f"n{p}") for p, inside in periods.items()],
        *[F.count_if(inside & F.col(e)).alias(f"{e}{p}") for p, inside in periods.items() for e in LIFT_EVENTS],
    )
    each = F.array(*[F.struct(F.lit(e).alias("event_name"), F.col(f"{e}1").alias("h1"), F.col(f"{e}2").alias("h2")) for e in LIFT_EVENTS])
    users = users.select("visits", "n1", "n2", F.inline(each))

    rows = events.sparkSession.createDataFrame([(v, e) for v in ("all", "mobile") for e in LIFT_EVENTS], "visits string, event_name string")
    key = ["visits", "event_name"]
    sums = users.groupBy(*key).agg(*[F.sum(c).alias(f"all_{c}") for c in ("n1", "n2", "h1", "h2")])
    rates = rows.join(sums, key, "left").select(
        *key, "all_n1", "all_n2", *[F.try_divide(f"all_h{p}", f"all_n{p}").alias(f"rate{p}") for p in periods]
    )
    # Six rows, whatever the number of users.
    parts = [F.try_divide(F.col(f"h{p}") - F.col(f"rate{p}") * F.col(f"n{p}"), f"all_n{p}") for p in periods]
    errors = users.join(F.broadcast(rates), key).groupBy(*key).agg(F.sqrt(F.sum((parts[1] - parts[0]) ** 2)).alias("standard_error"))
    change = F.col("rate2") - F.col("rate1")
    return rates.join(errors, key, "left").select(
        *key, F.col("rate1").alias("rate_before"), F.col("rate2").alias("rate_after"), change.alias("change"),
        "standard_error", (F.abs(change) > 1.96 * F.col("standard_error")).alias("significant"),
    )


_PERIOD = (
    "CASE WHEN CAST(ts AS DATE) BETWEEN DATE '2025-04-28' AND DATE '2025-05-27' THEN 'before' "
    "WHEN CAST(ts AS DATE) BETWEEN DATE '2025-05-28' AND DATE '2025-06-28' THEN 'after' END"
)


def _pilot_with(extra: str = "") -> str:
    from salonlens.operators.web import _sessions_sql

    return (
        f"WITH ev AS (SELECT DISTINCT *, {_PERIOD} AS period FROM web_events), "
        + _sessions_sql("period IS NOT NULL", "period")
        + extra
    )


# Reference SQL (DuckDB) for the tests, with the pilot's periods.
PILOT_KPIS_SQL = _pilot_with() + """,
p AS (SELECT * FROM (VALUES ('before', 30), ('after', 32)) AS t(period, days)),
s AS (SELECT period, count(DISTINCT user_id) AS users, count(*) AS sessions,
             count(*) FILTER (WHERE engaged) AS engaged FROM sess GROUP BY period),
v AS (SELECT period, count(*) AS page_views FROM ev WHERE event_name = 'page_view' AND period IS NOT NULL GROUP BY period)
SELECT p.period, CAST(p.days AS BIGINT) AS days, coalesce(s.users, 0) AS users, coalesce(s.sessions, 0) AS sessions,
       coalesce(v.page_views, 0) AS page_views,
       coalesce(CAST(s.engaged AS DOUBLE) / nullif(s.sessions, 0), 0.0) AS engagement_rate
FROM p LEFT JOIN s USING (period) LEFT JOIN v USING (period)
"""

PILOT_FUNNELS_SQL = f"""
WITH ev AS (SELECT DISTINCT *, {_PERIOD} AS period FROM web_events)
SELECT period, event_name, count(*) AS events FROM ev
WHERE period IS NOT NULL AND event_name IN ('page_view', 'view_item', 'add_to_cart', 'begin_checkout', 'purchase')
GROUP BY period, event_name
ORDER BY CASE WHEN period = 'before' THEN 0 ELSE 1 END, events DESC, event_name
"""

PILOT_DEVICES_SQL = _pilot_with() + """
SELECT period, device, count(*) AS sessions,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY period) AS share_pct
FROM sess GROUP BY period, device
"""

PILOT_DAILY_SQL = _pilot_with() + """
SELECT period, CAST(session_start AS DATE) AS date, count(*) AS sessions
FROM sess GROUP BY 1, 2 ORDER BY CASE WHEN period = 'before' THEN 0 ELSE 1 END, date
"""

_LIFT_BASE = _pilot_with() + """,
m AS (SELECT * FROM (VALUES (0, 'add_to_cart'), (1, 'begin_checkout'), (2, 'purchase'), (3, 'mobile_sessions')) AS t(o, metric)),
f AS (SELECT event_name AS metric, period, count(*) AS n FROM ev
      WHERE period IS NOT NULL AND event_name IN ('add_to_cart', 'begin_checkout', 'purchase') GROUP BY 1, 2
      UNION ALL
      SELECT 'mobile_sessions', period, count(*) FROM sess WHERE device = 'mobile' GROUP BY 2),
c AS (SELECT m.o, m.metric,
             max(f.n) FILTER (WHERE f.period = 'before') AS b, max(f.n) FILTER (WHERE f.period = 'after') AS a
      FROM m LEFT JOIN f USING (metric) GROUP BY m.o, m.metric)
"""

PILOT_LIFT_SQL = _LIFT_BASE + """,
d AS (SELECT o, metric,
             CASE WHEN metric = 'mobile_sessions' THEN coalesce(b, 0) ELSE b END AS before,
             CASE WHEN metric = 'mobile_sessions' THEN coalesce(a, 0) ELSE a END AS after FROM c),
r AS (SELECT *, CAST(round_even(CAST(100.0 * (after - before) / nullif(before, 0) AS DECIMAL(38,9)), 1) AS DOUBLE) AS change_pct FROM d)
SELECT metric, CAST(before AS BIGINT) AS before, CAST(after AS BIGINT) AS after, change_pct,
       CASE WHEN metric <> 'mobile_sessions' AND (before IS NULL OR after IS NULL) THEN '0%'
            WHEN change_pct IS NULL THEN NULL
            ELSE CASE WHEN change_pct > 0 THEN '+' ELSE '' END
                 || regexp_replace(CAST(CAST(change_pct AS DECIMAL(38,1)) AS VARCHAR), '\\.0$', '') || '%' END AS label
FROM r ORDER BY o
"""

PILOT_CONCLUSION_SQL = _LIFT_BASE + """,
d AS (SELECT o, metric, coalesce(b, 0) AS before, coalesce(a, 0) AS after FROM c),
r AS (SELECT *, CAST(round_even(CAST(100.0 * (after - before) / greatest(before, 1) AS DECIMAL(38,9)), 1) AS DOUBLE) AS change_pct FROM d)
SELECT metric, CAST(before AS BIGINT) AS before, CAST(after AS BIGINT) AS after, change_pct,
       CASE WHEN change_pct >= 0 THEN '+' ELSE '' END
       || regexp_replace(CAST(CAST(change_pct AS DECIMAL(38,1)) AS VARCHAR), '\\.0$', '') || '%' AS label
FROM r ORDER BY o
"""

PILOT_SIGNIFICANCE_SQL = _pilot_with() + """,
names AS (SELECT * FROM (VALUES ('add_to_cart'), ('begin_checkout'), ('purchase')) AS t(event_name)),
kinds AS (SELECT * FROM (VALUES ('all'), ('mobile')) AS t(visits)),
held AS (SELECT s.period, s.user_id, s.device, names.event_name,
                EXISTS (SELECT 1 FROM e WHERE e.period = s.period AND e.user_id = s.user_id AND e.event_name = names.event_name
                                          AND e.ts BETWEEN s.session_start AND s.session_end) AS has
         FROM sess s, names),
users AS (SELECT visits, event_name, user_id,
                 count(*) FILTER (period = 'before') AS n1, count(*) FILTER (period = 'before' AND has) AS h1,
                 count(*) FILTER (period = 'after') AS n2, count(*) FILTER (period = 'after' AND has) AS h2
          FROM held JOIN kinds ON visits = 'all' OR device = 'mobile' GROUP BY ALL),
sums AS (SELECT visits, event_name, nullif(sum(n1), 0)::DOUBLE AS a1, nullif(sum(n2), 0)::DOUBLE AS a2,
                sum(h1) / a1 AS r1, sum(h2) / a2 AS r2 FROM users GROUP BY ALL),
errors AS (SELECT visits, event_name, sqrt(sum(((h2 - r2 * n2) / a2 - (h1 - r1 * n1) / a1) ** 2)) AS standard_error
           FROM users JOIN sums USING (visits, event_name) GROUP BY ALL)
SELECT visits, event_name, r1 AS rate_before, r2 AS rate_after, r2 - r1 AS change, standard_error,
       abs(r2 - r1) > 1.96 * standard_error AS significant
FROM kinds CROSS JOIN names LEFT JOIN sums USING (visits, event_name) LEFT JOIN errors USING (visits, event_name)
"""
