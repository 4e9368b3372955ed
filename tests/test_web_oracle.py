"""Web and pilot reports against brute-force DuckDB SQL (one window per user)."""

import datetime as dt
import decimal

import pytest

from salonlens.operators import journeys, pilot, web
from salonlens.plans import web as jobs
from salonlens.streaming import compaction
from tests.conftest import _norm, assert_same_rows, data_dirs, duck, rows_of

CASES = {
    "web_sessions": (jobs.web_sessions, web.WEB_SESSIONS_SQL),
    "web_kpis": (jobs.web_kpis, web.WEB_KPIS_SQL),
    "web_daily": (jobs.web_daily, web.WEB_DAILY_SQL),
    "web_top_pages": (jobs.web_top_pages, web.WEB_TOP_PAGES_SQL),
    "web_top_sources": (jobs.web_top_sources, web.WEB_TOP_SOURCES_SQL),
    "web_devices": (jobs.web_devices, web.WEB_DEVICES_SQL),
    "web_search_terms": (jobs.web_search_terms, web.WEB_SEARCH_TERMS_SQL),
    "funnel_counts": (jobs.funnel_counts, web.FUNNEL_COUNTS_SQL),
    "funnel_conversion": (jobs.funnel_conversion, web.FUNNEL_CONVERSION_SQL),
    "pilot_kpis": (jobs.pilot_kpis, pilot.PILOT_KPIS_SQL),
    "pilot_funnels": (jobs.pilot_funnels, pilot.PILOT_FUNNELS_SQL),
    "pilot_devices": (jobs.pilot_devices, pilot.PILOT_DEVICES_SQL),
    "pilot_daily": (jobs.pilot_daily, pilot.PILOT_DAILY_SQL),
    "pilot_lift": (jobs.pilot_lift, pilot.PILOT_LIFT_SQL),
    "pilot_conclusion": (jobs.pilot_conclusion, pilot.PILOT_CONCLUSION_SQL),
    "pilot_significance": (jobs.pilot_significance, pilot.PILOT_SIGNIFICANCE_SQL),
    "purchase_attribution": (jobs.purchase_attribution, journeys.PURCHASE_ATTRIBUTION_SQL),
    "sessions_compaction": (jobs.sessions_compaction, compaction.CURRENT_VERSIONS_SQL),
    "abandoned_carts": (jobs.abandoned_carts, journeys.ABANDONED_CARTS_SQL),
}

ORDERED = {"web_daily", "web_top_pages", "web_top_sources", "web_devices", "web_search_terms",
           "funnel_conversion", "pilot_funnels", "pilot_daily", "pilot_lift", "pilot_conclusion"}


def _duck_rows(con, sql):
    out = []
    for r in con.execute(sql).fetchall():
        row = []
        for v in r:
            if isinstance(v, decimal.Decimal):
                v = float(v)
            row.append(v)
        out.append(tuple(_norm(v) for v in row))
    return out


@pytest.mark.parametrize("data_dir", data_dirs(), ids=["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_web_report_matches_reference_sql(spark, data_dir, name):
    job, sql = CASES[name]
    actual = rows_of(job(spark, data_dir))
    expected = _duck_rows(duck(data_dir), sql)
    assert_same_rows(actual, expected, ordered=name in ORDERED)


@pytest.mark.parametrize("data_dir", data_dirs(), ids=["sf0.01", "odd"])
def test_approximate_daily_users_within_five_percent(spark, data_dir):
    exact = {
        r[0]: (r[1], r[2])
        for r in duck(data_dir).execute(
            "SELECT CAST(ts AS DATE), count(DISTINCT user_id), "
            "count(DISTINCT event_id) FILTER (WHERE event_name = 'page_view') FROM web_events GROUP BY 1"
        ).fetchall()
    }
    got = jobs.web_daily_users_approx(spark, data_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        users, views = exact[r.date]
        assert abs(r.users - users) <= 0.05 * users
        assert r.page_views == views
