"""Small made-up journeys through the web shop, one rule each."""

import datetime as dt

import pytest

from salonlens.operators import journeys, web
from salonlens.sources.tables import INPUT_SCHEMAS

START = dt.datetime(2025, 3, 1, 12)


@pytest.fixture
def log(spark):
    def make(*events):
        rows = []
        for number, (user, days, minutes, name, source) in enumerate(events):
            ts = START + dt.timedelta(days=days, minutes=minutes)
            rows.append((number, ts, ts, user, name, "/", source, "mobile", None))
        frame = spark.createDataFrame([*rows, rows[0]], INPUT_SCHEMAS["web_events"])
        return frame, web.web_sessions(frame)

    return make


def test_purchases_are_credited_to_the_last_named_source(log):
    events = log(
        (1, 0, 0, "page_view", "nieuwsbrief"), (1, 5, 0, "page_view", " "), (1, 5, 1, "purchase", "search"),
        (1, 6, 0, "page_view", "Nieuwsbrief"), (1, 6, 1, "purchase", None),
        (2, 0, 0, "page_view", "search"), (2, 90, 0, "purchase", "(direct)"), (2, 90, 1, "purchase", "(direct)"),
        (3, 0, 0, "purchase", "(not set)"), (None, 0, 0, "purchase", "search"),
    )
    found = {tuple(r) for r in journeys.purchase_attribution(*events).collect()}
    assert found == {("nieuwsbrief", 1, 1, 1), ("Nieuwsbrief", 1, 1, 0), ("search", 1, 1, 1), ("(direct)", 3, 2, 0)}


def test_a_session_in_progress_counts_however_long_it_lasts(log):
    visit = [(1, 0, 25 * i, "page_view", "search") for i in range(120)]
    found = journeys.purchase_attribution(*log(*visit, (1, 0, 3000, "purchase", None)), lookback_days=1).collect()
    assert [tuple(r) for r in found] == [("search", 1, 1, 0)]


def test_only_what_follows_the_last_purchase_is_abandoned(log):
    events = log(
        (1, 0, 0, "add_to_cart", None), (1, 0, 1, "purchase", None), (1, 0, 2, "add_to_cart", None),
        (1, 0, 3, "begin_checkout", None), (1, 20, 0, "purchase", None), (1, 30, 0, "purchase", None),
        (2, 0, 0, "add_to_cart", None), (2, 0, 1, "purchase", None),
        (3, 0, 0, "add_to_cart", None), (3, 0, 0, "add_to_cart", None), (None, 0, 0, "add_to_cart", None),
    )
    after = START + dt.timedelta(minutes=2)
    assert {tuple(r) for r in journeys.abandoned_carts(*events).collect()} == {
        (1, START, 1, after, True, START + dt.timedelta(days=20)), (3, START, 2, START, False, None),
    }
