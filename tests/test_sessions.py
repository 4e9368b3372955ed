"""Session building: gap rules, bucket independence, duplicates and a hot user."""

import datetime as dt

import pytest

from salonlens.operators import web
from salonlens.operators.web import sessionize
from salonlens.sources.tables import INPUT_SCHEMAS

SCHEMA = (
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_name string, "
    "page_path string, source string, device string, search_term string"
)


def _events(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _t(minutes, seconds=0):
    return dt.datetime(2025, 12, 1, 23, 0) + dt.timedelta(minutes=minutes, seconds=seconds)


def test_exact_gap_continues_and_one_second_more_splits(spark):
    rows = [
        (1, _t(0), 7, "page_view", "/", "a", "mobile", None),
        (2, _t(30), 7, "view_item", "/", "b", "desktop", None),  # exactly 30 minutes: same session
        (3, _t(60, 1), 7, "purchase", "/", "c", "tablet", None),  # 30 minutes and 1 second: new session
        (3, _t(60, 1), 7, "purchase", "/", "c", "tablet", None),  # a redelivered copy
        (4, _t(61), None, "page_view", "/", "d", "mobile", None),  # no user: not in any session
    ]
    out = sessionize(_events(spark, rows)).orderBy("session_start").collect()
    assert [(r.events, r.page_views, r.source, r.device, r.engaged) for r in out] == [
        (2, 1, "a", "mobile", True),
        (1, 0, "c", "tablet", True),
    ]
    assert out[0].session_end == _t(30)


def test_single_event_session_is_not_engaged(spark):
    out = sessionize(_events(spark, [(1, _t(0), 1, "view_item", "/", "s", "d", None)])).collect()
    assert len(out) == 1 and out[0].engaged is False


def test_first_event_by_event_id_on_equal_times(spark):
    rows = [
        (9, _t(0), 1, "page_view", "/", "late-id", "x", None),
        (5, _t(0), 1, "page_view", "/", "early-id", "y", None),
    ]
    out = sessionize(_events(spark, rows)).collect()
    assert out[0].source == "early-id" and out[0].device == "y" and out[0].page_views == 2


@pytest.mark.parametrize("bucket", [1, 7, 60, 100000])
def test_sessions_do_not_depend_on_bucket_size(spark, bucket):
    # A hot user with events every 10 minutes for two days (one long session
    # across many buckets) plus users whose gaps sit on both sides of 30 minutes.
    rows = [(i, _t(10 * i), 1, "page_view", "/", "mon", "bot", None) for i in range(300)]
    eid = 1000
    for user in range(2, 12):
        minute = 0
        for step in range(20):
            minute += 29 if (step + user) % 3 else 31
            rows.append((eid, _t(minute, user % 2), user, "view_item", "/p", f"s{step}", "mobile", None))
            eid += 1
    events = _events(spark, rows)
    expected = sorted(map(tuple, sessionize(events, bucket_minutes=100000).collect()))
    actual = sorted(map(tuple, sessionize(events, bucket_minutes=bucket).collect()))
    assert actual == expected
    hot = [r for r in expected if r[0] == 1]
    assert len(hot) == 1 and hot[0][3] == 300


def test_range_keeps_only_events_inside(spark):
    rows = [
        (1, dt.datetime(2025, 11, 30, 23, 50), 1, "page_view", "/", "a", "m", None),
        (2, dt.datetime(2025, 12, 1, 0, 5), 1, "page_view", "/", "b", "m", None),
    ]
    out = web.web_kpis(_events(spark, rows)).collect()[0]
    assert (out.users, out.sessions, out.page_views) == (1, 1, 1)


def test_empty_range_gives_zeros(spark):
    rows = [(1, dt.datetime(2024, 1, 1), 1, "page_view", "/", "a", "m", None)]
    out = web.web_kpis(_events(spark, rows)).collect()[0]
    assert tuple(out) == (0, 0, 0, 0.0)


def test_funnel_conversion_edge_counts(spark):
    # Counts 100, 50, 0, 5, 10 give conversions 50, 0, 0, 200 and none.
    counts = {"page_view": 100, "view_item": 50, "add_to_cart": 0, "begin_checkout": 5, "purchase": 10}
    rows, eid = [], 0
    for name, n in counts.items():
        for _ in range(n):
            eid += 1
            rows.append((eid, dt.datetime(2025, 12, 2, 10, 0), eid, name, "/", "s", "m", None))
    out = web.funnel_conversion(_events(spark, rows)).orderBy("step").collect()
    assert [r.conversion_pct for r in out] == [50.0, 0.0, 0.0, 200.0, None]
    assert [r.drop_off_pct for r in out] == [50.0, 100.0, 100.0, -100.0, None]
    assert [r.size_pct for r in out] == [100.0, 50.0, 35.0, 35.0, 35.0]


def test_search_terms_junk_removed_after_top(spark):
    rows, eid = [], 0
    for term, n in [(None, 9), (" ", 8), ("(not set)", 7), ("Shampoo", 6), ("shampoo ", 5), ("", 4)]:
        for _ in range(n):
            eid += 1
            rows.append((eid, dt.datetime(2025, 12, 3), 1, "view_search_results", "/s", "s", "m", term))
    out = web.web_search_terms(_events(spark, rows), k=4).collect()
    assert [(r.search_term, r.events) for r in out] == [("Shampoo", 6)]


def test_events_are_dealt_over_all_shuffle_partitions(spark):
    events = spark.createDataFrame([], INPUT_SCHEMAS["web_events"])
    plan = sessionize(events)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan
