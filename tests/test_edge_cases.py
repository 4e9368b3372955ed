"""Hand-computed edge cases on small invented frames."""

import datetime as dt
import decimal

import pytest

from salonlens.operators import members as mem
from salonlens.operators import newsletters as news
from salonlens.operators import pilot
from salonlens.operators import revenue as rev
from salonlens.operators import scorecard
from salonlens.operators import social
from salonlens.sources.tables import INPUT_SCHEMAS

AS_OF = dt.date(2026, 6, 30)
D = decimal.Decimal


def _df(spark, name, rows):
    return spark.createDataFrame(rows, INPUT_SCHEMAS[name])


def _member(last=None, signup=None, cid=1, city="X"):
    return (cid, city, signup, last)


def test_activity_boundaries(spark):
    rows = [_member(AS_OF - dt.timedelta(days=365)), _member(AS_OF - dt.timedelta(days=366)), _member(None),
            _member(AS_OF + dt.timedelta(days=3))]
    got = {r.status: r.members for r in mem.member_activity(_df(spark, "members", rows), AS_OF).collect()}
    assert got == {"active": 2, "dormant": 1, "never_active": 1}
    rows = [_member(AS_OF - dt.timedelta(days=90)), _member(AS_OF - dt.timedelta(days=91)), _member(None)]
    got = {r.status: r.members for r in mem.member_status_90d(_df(spark, "members", rows), AS_OF).collect()}
    assert got == {"active": 1, "dormant": 2}


@pytest.mark.parametrize("current, previous, pct, label", [(3, 0, 100.0, "+100%"), (0, 0, 0.0, "+0%"), (3, 4, -25.0, "-25%")])
def test_signup_trend(spark, current, previous, pct, label):
    rows = [_member(signup=AS_OF - dt.timedelta(days=1)) for _ in range(current)]
    rows += [_member(signup=AS_OF - dt.timedelta(days=8)) for _ in range(previous)]
    rows += [_member(signup=AS_OF - dt.timedelta(days=14))]  # outside both weeks
    out = mem.signup_trend_7d(_df(spark, "members", rows), AS_OF).collect()[0]
    assert (out.current, out.previous, out.change_pct, out.label) == (current, previous, pct, label)


def test_growth_against_previous_month_present(spark):
    rows = [_member(signup=dt.date(2026, 1, 5)) for _ in range(10)] + [_member(signup=dt.date(2026, 3, 5)) for _ in range(15)]
    out = mem.member_growth_mom(_df(spark, "members", rows)).collect()
    assert [(r.new_members, r.change_pct) for r in out] == [(10, None), (15, 50.0)]
    cum = mem.member_growth_cumulative(_df(spark, "members", rows)).collect()
    assert [r.cumulative for r in cum] == [10, 25]


def _use(discount, revenue=D("10.00"), date=dt.date(2026, 1, 1), cid=1, code="PP1"):
    return (cid, date, code, "deal", discount, revenue, "Haar")


def test_discount_sign_rules(spark):
    uses = _df(spark, "deal_uses", [_use(D("-5.00")), _use(None, None)])
    plain = rev.deal_performance(uses).collect()[0]
    signed = rev.deal_performance_signed(uses).collect()[0]
    assert (plain.discount, plain.revenue, plain.revenue_per_use) == (5.0, 10.0, 5.0)
    assert (signed.discount, signed.revenue, signed.revenue_per_use) == (-5.0, 10.0, 5.0)


def test_single_month_trend_is_up_with_zero_change(spark):
    out = rev.revenue_trend(_df(spark, "deal_uses", [_use(D("-1.00"))])).collect()
    assert [(r.previous_revenue, r.change_pct, r.direction) for r in out] == [(None, 0.0, "up")]


def test_open_rates_weighted_and_unweighted(spark):
    rows = [(dt.date(2026, 1, 1), "a", 100, 10, 1, 0, 0), (dt.date(2026, 1, 2), "b", 1000, 300, 2, 0, 0),
            (dt.date(2026, 1, 3), "c", 0, 5, 5, 0, 0)]
    df = _df(spark, "newsletters", rows)
    two = _df(spark, "newsletters", rows[:2])
    assert news.newsletter_kpis(two).collect()[0].open_rate == 28.2
    assert news.newsletter_summary(two).collect()[0].mean_open_rate == 20.0
    # A send with nothing sent has no rate but its opens still count in the weighted rate.
    assert news.newsletter_kpis(df).collect()[0].open_rate == 28.6
    assert news.newsletter_summary(df).collect()[0].mean_open_rate == 20.0
    rates = {r.campaign: r.open_rate for r in news.newsletter_rates(df).collect()}
    assert rates == {"a": 10.0, "b": 30.0, "c": None}


def test_engagement_with_a_missing_part(spark):
    post = (dt.date(2026, 1, 1), "Instagram", "Reel", "t", "c")
    rows = [post + (4, 100, 3, 2, 1, None, None), post + (4, 100, None, 2, 1, None, None)]
    out = social.social_kpis(_df(spark, "posts", rows)).collect()[0]
    assert (out.views, out.engagement, out.engagement_rate) == (200, 10, 5.0)


def test_follower_trend_example(spark):
    rows = [(dt.date(2026, 1, 1), "Instagram", 100), (dt.date(2026, 1, 11), "Instagram", 130),
            (dt.date(2026, 2, 10), "Instagram", 117), (dt.date(2026, 2, 10), "instagram", 5)]
    out = {r.platform: r for r in social.follower_trend_30d(_df(spark, "followers", rows)).collect()}
    r = out["Instagram"]
    assert (r.latest_followers, r.previous_followers, r.reference_date, r.change_pct) == (117, 130, dt.date(2026, 1, 11), -10.0)
    assert out["instagram"].change_pct is None and out["instagram"].reference_date is None
    growth = {r.platform: (r.current_followers, r.growth) for r in social.follower_growth(_df(spark, "followers", rows)).collect()}
    assert growth["Instagram"] == (130, 30)


def _event(eid, day, name, user=None, device="desktop"):
    ts = dt.datetime(2025, 5, 1, 12) if day == "before" else dt.datetime(2025, 6, 1, 12)
    return (eid, ts, ts, user, name, "/", "s", device, None)


def test_pilot_labels(spark):
    rows = [_event(i, "after", "add_to_cart") for i in range(4)]
    rows += [_event(10 + i, d, "purchase") for i in range(4) for d in ("before", "after")]
    events = _df(spark, "web_events", [(i, *r[1:]) for i, r in enumerate(rows)])
    lift = {r.metric: (r.before, r.after, r.change_pct, r.label) for r in pilot.pilot_lift(events).collect()}
    assert lift["add_to_cart"] == (None, 4, None, "0%")
    assert lift["purchase"] == (4, 4, 0.0, "0%")
    assert lift["mobile_sessions"] == (0, 0, None, None)
    conclusion = {r.metric: (r.before, r.after, r.change_pct, r.label) for r in pilot.pilot_conclusion(events).collect()}
    assert conclusion["add_to_cart"] == (0, 4, 400.0, "+400%")
    assert conclusion["purchase"] == (4, 4, 0.0, "+0%")


def test_scorecard_labels(spark):
    uses = _df(spark, "deal_uses", [_use(D("-1.00"), D("1234.50")), _use(D("-1.00"), D("1000.00"), dt.date(2026, 2, 1), cid=2)])
    letters = _df(spark, "newsletters", [(dt.date(2026, 1, 1), "a", 1000, 282, 1, 0, 0)])
    appts = _df(spark, "appointments", [(1, dt.date(2026, 1, 1), "Knippen", "Nee", "Haar")] * 3)
    got = {r.metric: (r.value, r.label) for r in scorecard.kpi_scorecard(uses, letters, appts).collect()}
    assert got["revenue"] == (2234.5, "€ 2.234")
    assert got["revenue_trend"] == (-19.0, "-19%")
    assert got["customers"] == (2.0, "2")
    assert got["open_rate"] == (28.2, "28.2%")
    assert got["bookings"] == (3.0, "3")
    empty = scorecard.kpi_scorecard(uses.limit(0), letters.limit(0), appts.limit(0)).collect()
    assert {r.metric: r.label for r in empty}["revenue"] == "n.v.t."
