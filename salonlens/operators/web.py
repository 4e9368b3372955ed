"""Web analytics from the collected event log: sessions, daily figures,
top pages and sources, devices, search terms and the checkout funnel.

Rows that share an ``event_id`` are redeliveries of one event and count once.
Date ranges include both ends and are applied to the raw ``ts`` bounds, so the
filter reaches the Parquet scan.  Sessions are always built from the events
inside the range only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salonlens.functions import pct, round_half_even
from salonlens.functions.spread import spread

DEFAULT_START = dt.date(2025, 12, 1)
DEFAULT_END = dt.date(2025, 12, 31)

# The checkout funnel, in step order.
FUNNEL_STEPS = ["page_view", "view_item", "add_to_cart", "begin_checkout", "purchase"]

# Search terms that carry no search: removed after the top list is taken.
NOT_SET = "(not set)"

_MICROS_PER_MINUTE = 60 * 1_000_000


def as_date(d) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def ts_at(day: dt.date) -> F.Column:
    """Midnight of a day as a ``timestamp_ntz`` literal."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def in_range(start, end) -> F.Column:
    """Events whose ``ts`` falls on a date from ``start`` to ``end`` inclusive."""
    start, end = as_date(start), as_date(end)
    return (F.col("ts") >= ts_at(start)) & (F.col("ts") < ts_at(end + dt.timedelta(days=1)))


def range_events(events: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return events.where(in_range(start, end))


def micros(ts: str = "ts") -> F.Column:
    """Microseconds since 1970 of a ``timestamp_ntz``, without any time zone."""
    return F.timestamp_diff("MICROSECOND", ts_at(dt.date(1970, 1, 1)), F.col(ts))


def sessionize(
    events: DataFrame,
    gap_minutes: int = 30,
    keys: tuple[str, ...] = (),
    bucket_minutes: int = 60,
    summary: bool = False,
    holds: tuple[str, ...] = (),
) -> DataFrame:
    """Cut each user's events into sessions; a gap above ``gap_minutes`` starts one.

    Events are ordered by ``ts`` then ``event_id`` per user (and per extra
    ``keys``, such as a period).  Events without a user are left out.

    The work is spread over (user, time bucket) pairs rather than over users,
    so a single user with a large share of all events (a monitoring client)
    does not end up on one task, and the events are shuffled only once:

    1. events are hash-partitioned by (user, bucket) and deduplicated there
       (copies are identical rows, so they meet in one partition and the
       distinct needs no further shuffle);
    2. an ordered window cuts each bucket into segments at gaps above the
       limit, and the segments are aggregated in place (partial figures:
       first and last time, counts, first event, purchase);
    3. only a bucket's first and last segments can join a neighbouring
       bucket's.  Those boundary segments (at most two per user and bucket,
       so bounded by the calendar, not by the number of events) are brought
       together per user and merged across buckets; interior segments are
       already whole sessions and stay spread out;
    4. segments are summed into sessions, with partial aggregation.

    With ``summary`` the result keeps what merging sessions later needs (the
    first event's id and whether a purchase occurred) instead of ``engaged``.
    For every event name in ``holds`` a column of that name tells whether the
    session has such an event.
    """
    gap = gap_minutes * _MICROS_PER_MINUTE
    bucket = bucket_minutes * _MICROS_PER_MINUTE
    keys = tuple(keys)
    user_keys = [*keys, "user_id"]
    part = [*user_keys, "_b"]

    rows = (
        events.where(F.col("user_id").isNotNull())
        .select(*keys, "user_id", "event_id", "ts", "event_name", "source", "device")
        .withColumn("_t", micros())
        .withColumn("_b", F.floor(F.col("_t") / F.lit(bucket)))
        .transform(spread, *part)
        .distinct()
    )
    in_bucket = Window.partitionBy(*part).orderBy("_t", "event_id")
    previous = F.lag("_t").over(in_bucket)
    starts = previous.isNull() | ((F.col("_t") - previous) > gap)
    rows = rows.withColumn(
        "_seg",
        F.max(F.when(starts, F.col("_t"))).over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    first = F.min(F.struct("_t", "event_id", "source", "device"))
    segments = rows.groupBy(*part, "_seg").agg(
        F.min("ts").alias("_start_ts"),
        F.max("ts").alias("_end_ts"),
        F.max("_t").alias("_end"),
        F.count(F.lit(1)).alias("_events"),
        F.count_if(F.col("event_name") == "page_view").alias("_views"),
        first.alias("_first"),
        F.bool_or(F.col("event_name") == "purchase").alias("_purchase"),
        *[F.coalesce(F.bool_or(F.col("event_name") == name), F.lit(False)).alias(name) for name in holds],
    )
    whole_bucket = Window.partitionBy(*part)
    boundary = (F.col("_seg") == F.min("_seg").over(whole_bucket)) | (F.col("_seg") == F.max("_seg").over(whole_bucket))
    segments = segments.withColumn("_group", F.when(~boundary, F.col("_b")))
    across = Window.partitionBy(*user_keys, "_group").orderBy("_seg", F.col("_first.event_id"))
    reach = F.max("_end").over(across.rowsBetween(Window.unboundedPreceding, -1))
    begins = reach.isNull() | ((F.col("_seg") - reach) > gap)
    segments = segments.repartition(*user_keys, "_group").withColumn(
        "_sid",
        F.max(F.when(begins, F.col("_seg"))).over(across.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    sessions = segments.groupBy(*user_keys, "_sid").agg(
        F.min("_start_ts").alias("session_start"),
        F.max("_end_ts").alias("session_end"),
        (F.max("_end") - F.min("_seg")).alias("_span"),
        F.sum("_events").alias("events"),
        F.sum("_views").alias("page_views"),
        F.min("_first").alias("_first"),
        F.bool_or("_purchase").alias("_purchase"),
        *[F.bool_or(name).alias(name) for name in holds],
    )
    head = [
        *user_keys, "session_start", "session_end", "events", "page_views",
        F.col("_first.source").alias("source"), F.col("_first.device").alias("device"), *holds,
    ]
    if summary:
        return sessions.select(*head, F.col("_first.event_id").alias("first_id"), F.col("_purchase").alias("purchase"))
    engaged = (F.col("_span") > 10 * 1_000_000) | (F.col("page_views") >= 2) | F.col("_purchase")
    return sessions.select(*head, engaged.alias("engaged"))


def web_sessions(events: DataFrame, gap_minutes: int = 30, start=None, end=None) -> DataFrame:
    """Sessions of the whole log, or of the events in an optional date range."""
    if start is not None or end is not None:
        events = events.where(in_range(start or dt.date.min, end or dt.date(9998, 12, 31)))
    return sessionize(events, gap_minutes)


def _fill_zero(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(*[F.coalesce(F.col(c), F.lit(0)).alias(c) if c in cols else c for c in df.columns])


def kpis_by(events: DataFrame, sessions: DataFrame, keys: list[str]) -> DataFrame:
    """Users, sessions, page views and engagement rate per ``keys`` (maybe none)."""
    # Counted per user first, so that one pass over the sessions gives users and sessions.
    per_user = sessions.groupBy(*keys, "user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("engaged").alias("_engaged"),
    )
    session_part = per_user.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("sessions").alias("sessions"),
        F.sum("_engaged").alias("_engaged"),
    )
    views_part = (
        events.where(F.col("event_name") == "page_view")
        .select(*keys, "event_id")
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("page_views"))
    )
    return session_part.unionByName(views_part, allowMissingColumns=True)


def _finish_kpis(df: DataFrame, keys: list[str]) -> DataFrame:
    out = df.groupBy(*keys).agg(
        F.coalesce(F.sum("users"), F.lit(0)).alias("users"),
        F.coalesce(F.sum("sessions"), F.lit(0)).alias("sessions"),
        F.coalesce(F.sum("page_views"), F.lit(0)).alias("page_views"),
        F.coalesce(F.sum("_engaged"), F.lit(0)).alias("_engaged"),
    )
    rate = F.coalesce(F.col("_engaged") / F.when(F.col("sessions") > 0, F.col("sessions")), F.lit(0.0))
    return out.select(*keys, "users", "sessions", "page_views", rate.alias("engagement_rate"))


def web_kpis(events: DataFrame, start=DEFAULT_START, end=DEFAULT_END, sessions: DataFrame | None = None) -> DataFrame:
    """One row: users, sessions, page views and engagement rate; zeros without data.

    ``sessions`` are those of the range, where they are built already.
    """
    scoped = range_events(events, start, end)
    return _finish_kpis(kpis_by(scoped, sessionize(scoped) if sessions is None else sessions, []), [])


def web_daily(events: DataFrame, start=DEFAULT_START, end=DEFAULT_END, sessions: DataFrame | None = None) -> DataFrame:
    """Users and sessions per date with events, ascending."""
    scoped = range_events(events, start, end).withColumn("date", F.to_date("ts"))
    users = scoped.groupBy("date").agg(F.count_distinct("user_id").alias("users"))
    starts = (
        (sessionize(scoped) if sessions is None else sessions)
        .groupBy(F.to_date("session_start").alias("date"))
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    both = users.unionByName(starts, allowMissingColumns=True)
    return (
        both.groupBy("date")
        .agg(
            F.coalesce(F.sum("users"), F.lit(0)).alias("users"),
            F.coalesce(F.sum("sessions"), F.lit(0)).alias("sessions"),
        )
        .orderBy("date")
    )


def web_top_pages(events: DataFrame, start=DEFAULT_START, end=DEFAULT_END, k: int = 20) -> DataFrame:
    """The ``k`` most viewed page paths (query strings included)."""
    views = (
        range_events(events, start, end)
        .where(F.col("event_name") == "page_view")
        .groupBy("page_path")
        .agg(F.count_distinct("event_id").alias("views"))
    )
    return views.orderBy(F.desc("views"), F.asc_nulls_last("page_path")).limit(k)


def web_top_sources(
    events: DataFrame, start=DEFAULT_START, end=DEFAULT_END, k: int = 20, sessions: DataFrame | None = None
) -> DataFrame:
    """The ``k`` traffic sources with most sessions (source of a session's first event)."""
    per_source = (
        (sessionize(range_events(events, start, end)) if sessions is None else sessions)
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    return per_source.orderBy(F.desc("sessions"), F.asc_nulls_last("source")).limit(k)


def web_devices(events: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Users per device category with each device's share of the summed users."""
    per_device = (
        range_events(events, start, end)
        .groupBy("device")
        .agg(F.count_distinct("user_id").alias("users"))
    )
    total = F.sum("users").over(Window.partitionBy())
    return per_device.withColumn("share_pct", pct("users", total)).orderBy(
        F.desc("users"), F.asc_nulls_last("device")
    )


def web_search_terms(events: DataFrame, start=DEFAULT_START, end=DEFAULT_END, k: int = 10) -> DataFrame:
    """Event counts of the ``k`` most frequent search terms, junk removed afterwards."""
    per_term = (
        range_events(events, start, end)
        .groupBy("search_term")
        .agg(F.count_distinct("event_id").alias("events"))
    )
    top = per_term.orderBy(F.desc("events"), F.asc_nulls_last("search_term")).limit(k)
    term = F.col("search_term")
    keep = term.isNotNull() & (F.btrim(term, F.lit(" ")) != "") & (term != NOT_SET)
    return top.where(keep).orderBy(F.desc("events"), F.asc("search_term"))


def funnel_counts(events: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Event counts of the funnel steps that occur in the range."""
    return (
        range_events(events, start, end)
        .where(F.col("event_name").isin(FUNNEL_STEPS))
        .groupBy("event_name")
        .agg(F.count_distinct("event_id").alias("events"))
    )


def funnel_conversion(events: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The five steps with counts, conversion to the next step, drop-off and width.

    The counts are pivoted into one row, from which the five step rows are
    built directly; no window or join is needed.
    """
    counts = (
        range_events(events, start, end)
        .where(F.col("event_name").isin(FUNNEL_STEPS))
        .groupBy()
        .pivot("event_name", FUNNEL_STEPS)
        .agg(F.count_distinct("event_id"))
    )
    c = [F.coalesce(F.col(s), F.lit(0)) for s in FUNNEL_STEPS]
    largest = F.greatest(F.greatest(*c), F.lit(1))
    steps = []
    for i, name in enumerate(FUNNEL_STEPS):
        if i + 1 < len(FUNNEL_STEPS):
            conversion = F.when(c[i] == 0, F.lit(0.0)).otherwise(round_half_even(pct(c[i + 1], c[i]), 1))
            drop_off = F.round(F.lit(100.0) - conversion, 1)
        else:
            conversion = drop_off = F.lit(None).cast("double")
        size = F.greatest(F.lit(35.0), round_half_even(F.lit(100.0) * c[i] / largest, 0))
        steps.append(
            F.struct(
                F.lit(i + 1).cast("bigint").alias("step"),
                F.lit(name).alias("event_name"),
                c[i].alias("events"),
                conversion.alias("conversion_pct"),
                drop_off.alias("drop_off_pct"),
                size.alias("size_pct"),
            )
        )
    return counts.select(F.inline(F.array(*steps)))


def _sessions_sql(where: str, keys: str = "") -> str:
    """DuckDB SQL of sessions over the distinct events matching ``where``.

    The straightforward form: one ordered window per user over all events.
    """
    k = f"{keys}, " if keys else ""
    return f"""
e AS (SELECT DISTINCT {k}event_id, ts, user_id, event_name, source, device FROM ev
      WHERE user_id IS NOT NULL AND {where}),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS s
      FROM e WINDOW w AS (PARTITION BY {k}user_id ORDER BY ts, event_id)),
n AS (SELECT *, sum(s) OVER (PARTITION BY {k}user_id ORDER BY ts, event_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g),
sess AS (
  SELECT {k}user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
         count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
         first(source ORDER BY ts, event_id) AS source, first(device ORDER BY ts, event_id) AS device,
         (max(ts) - min(ts) > INTERVAL 10 SECOND
          OR count(*) FILTER (WHERE event_name = 'page_view') >= 2
          OR bool_or(event_name = 'purchase')) AS engaged
  FROM n GROUP BY {k}user_id, sid
)"""


_RANGE = "CAST(ts AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'"
_EVENTS = "ev AS (SELECT DISTINCT * FROM web_events)"

# Reference SQL (DuckDB) for the tests, with the default date range.
WEB_SESSIONS_SQL = f"""
WITH {_EVENTS}, {_sessions_sql('TRUE')}
SELECT user_id, session_start, session_end, events, page_views, source, device, engaged FROM sess
"""

WEB_KPIS_SQL = f"""
WITH {_EVENTS}, {_sessions_sql(_RANGE)},
s AS (SELECT count(DISTINCT user_id) AS users, count(*) AS sessions, count(*) FILTER (WHERE engaged) AS engaged FROM sess),
p AS (SELECT count(*) AS page_views FROM ev WHERE event_name = 'page_view' AND {_RANGE})
SELECT s.users, s.sessions, p.page_views,
       coalesce(CAST(s.engaged AS DOUBLE) / nullif(s.sessions, 0), 0.0) AS engagement_rate
FROM s, p
"""

WEB_DAILY_SQL = f"""
WITH {_EVENTS}, {_sessions_sql(_RANGE)},
d AS (SELECT CAST(ts AS DATE) AS date, count(DISTINCT user_id) AS users FROM ev WHERE {_RANGE} GROUP BY 1),
st AS (SELECT CAST(session_start AS DATE) AS date, count(*) AS sessions FROM sess GROUP BY 1)
SELECT d.date, d.users, coalesce(st.sessions, 0) AS sessions
FROM d LEFT JOIN st USING (date) ORDER BY d.date
"""

WEB_TOP_PAGES_SQL = f"""
WITH {_EVENTS}
SELECT page_path, count(*) AS views FROM ev WHERE event_name = 'page_view' AND {_RANGE}
GROUP BY page_path ORDER BY views DESC, page_path LIMIT 20
"""

WEB_TOP_SOURCES_SQL = f"""
WITH {_EVENTS}, {_sessions_sql(_RANGE)}
SELECT source, count(*) AS sessions FROM sess GROUP BY source ORDER BY sessions DESC, source NULLS LAST LIMIT 20
"""

WEB_DEVICES_SQL = f"""
WITH {_EVENTS},
d AS (SELECT device, count(DISTINCT user_id) AS users FROM ev WHERE {_RANGE} GROUP BY device)
SELECT device, users, 100.0 * users / nullif(sum(users) OVER (), 0) AS share_pct
FROM d ORDER BY users DESC, device NULLS LAST
"""

WEB_SEARCH_TERMS_SQL = f"""
WITH {_EVENTS},
t AS (SELECT search_term, count(*) AS events FROM ev WHERE {_RANGE}
      GROUP BY search_term ORDER BY events DESC, search_term NULLS LAST LIMIT 10)
SELECT search_term, events FROM t
WHERE search_term IS NOT NULL AND trim(search_term, ' ') <> '' AND search_term <> '(not set)'
ORDER BY events DESC, search_term
"""

FUNNEL_COUNTS_SQL = f"""
WITH {_EVENTS}
SELECT event_name, count(*) AS events FROM ev
WHERE {_RANGE} AND event_name IN ('page_view', 'view_item', 'add_to_cart', 'begin_checkout', 'purchase')
GROUP BY event_name
"""

FUNNEL_CONVERSION_SQL = f"""
WITH {_EVENTS},
steps AS (SELECT * FROM (VALUES (1, 'page_view'), (2, 'view_item'), (3, 'add_to_cart'),
                                (4, 'begin_checkout'), (5, 'purchase')) AS s(step, event_name)),
c AS (SELECT event_name, count(*) AS n FROM ev WHERE {_RANGE} GROUP BY event_name),
j AS (SELECT s.step, s.event_name, coalesce(c.n, 0) AS events FROM steps s LEFT JOIN c USING (event_name)),
k AS (SELECT *, lead(events) OVER (ORDER BY step) AS nxt, max(events) OVER () AS top FROM j),
v AS (SELECT step, event_name, events,
             CASE WHEN step = 5 THEN NULL WHEN events = 0 THEN 0.0
                  ELSE CAST(round_even(CAST(100.0 * nxt / events AS DECIMAL(38,9)), 1) AS DOUBLE) END AS conversion_pct,
             greatest(35.0, CAST(round_even(CAST(100.0 * events / greatest(top, 1) AS DECIMAL(38,9)), 0) AS DOUBLE)) AS size_pct
      FROM k)
SELECT CAST(step AS BIGINT) AS step, event_name, CAST(events AS BIGINT) AS events, conversion_pct,
       CAST(round(CAST(100.0 - conversion_pct AS DECIMAL(38,9)), 1) AS DOUBLE) AS drop_off_pct,
       CAST(size_pct AS DOUBLE) AS size_pct
FROM v ORDER BY step
"""


def web_daily_users_approx(events: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Approximate distinct users and exact page views per date of the whole log.

    Users are counted with a HyperLogLog sketch per date, merged across
    executors, so the cost does not grow with the number of users.  The sketch
    is exact for small days and within a percent or so for large ones.  Copies
    of an event never change a figure.
    """
    dated = events.withColumn("date", F.to_date("ts"))
    users = dated.groupBy("date").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", sketch_bits)).alias("users"))
    views = (
        dated.where(F.col("event_name") == "page_view")
        .select("date", "event_id")
        .distinct()
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("page_views"))
    )
    return (
        users.unionByName(views, allowMissingColumns=True)
        .groupBy("date")
        .agg(
            F.coalesce(F.max("users"), F.lit(0)).cast("double").alias("users"),
            F.coalesce(F.max("page_views"), F.lit(0)).alias("page_views"),
        )
        .orderBy("date")
    )
