"""Each report against independently written DuckDB SQL over the same tables."""

import datetime as dt
import decimal

import pytest

from salonlens.operators import appointments as appts
from salonlens.operators import coupons as cp
from salonlens.operators import loyalty
from salonlens.operators import members as mem
from salonlens.operators import newsletters as news
from salonlens.operators import revenue as rev
from salonlens.operators import scorecard as score
from salonlens.operators import social
from salonlens.plans import reports
from tests.conftest import assert_same_rows, data_dirs, duck, rows_of

CASES = {
    "coupon_kpis": (reports.coupon_kpis, cp.COUPON_KPIS_SQL),
    "coupon_monthly": (reports.coupon_monthly, cp.COUPON_MONTHLY_SQL),
    "coupon_performance": (reports.coupon_performance, cp.COUPON_PERFORMANCE_SQL),
    "coupon_codes": (reports.coupon_codes, cp.COUPON_CODES_SQL),
    "coupon_detail": (reports.coupon_detail, cp.COUPON_DETAIL_SQL),
    "coupon_scorecard": (reports.coupon_scorecard, cp.COUPON_SCORECARD_SQL),
    "member_activity": (reports.member_activity, mem.MEMBER_ACTIVITY_SQL),
    "member_status_90d": (reports.member_status_90d, mem.MEMBER_STATUS_90D_SQL),
    "member_growth": (reports.member_growth, mem.MEMBER_GROWTH_SQL),
    "members_by_city": (reports.members_by_city, mem.MEMBERS_BY_CITY_SQL),
    "customer_360": (reports.customer_360, mem.CUSTOMER_360_SQL),
    "member_kpis": (reports.member_kpis, mem.MEMBER_KPIS_SQL),
    "signup_trend_7d": (reports.signup_trend_7d, mem.SIGNUP_TREND_7D_SQL),
    "member_growth_mom": (reports.member_growth_mom, mem.MEMBER_GROWTH_MOM_SQL),
    "member_growth_cumulative": (reports.member_growth_cumulative, mem.MEMBER_GROWTH_CUMULATIVE_SQL),
    "revenue_total": (reports.revenue_total, rev.REVENUE_TOTAL_SQL),
    "customer_count": (reports.customer_count, rev.CUSTOMER_COUNT_SQL),
    "revenue_by_city": (reports.revenue_by_city, rev.REVENUE_BY_CITY_SQL),
    "revenue_monthly": (reports.revenue_monthly, rev.REVENUE_MONTHLY_SQL),
    "customer_behaviour": (reports.customer_behaviour, rev.CUSTOMER_BEHAVIOUR_SQL),
    "deal_performance": (reports.deal_performance, rev.DEAL_PERFORMANCE_SQL),
    "deal_performance_signed": (reports.deal_performance_signed, rev.DEAL_PERFORMANCE_SIGNED_SQL),
    "deal_totals": (reports.deal_totals, rev.DEAL_TOTALS_SQL),
    "revenue_by_segment": (reports.revenue_by_segment, rev.REVENUE_BY_SEGMENT_SQL),
    "top_cities": (reports.top_cities, rev.TOP_CITIES_SQL),
    "revenue_trend": (reports.revenue_trend, rev.REVENUE_TREND_SQL),
    "retention_split": (reports.retention_split, rev.RETENTION_SPLIT_SQL),
    "stage_newsletters": (reports.stage_newsletters, news.STAGE_NEWSLETTERS_SQL),
    "newsletter_rates": (reports.newsletter_rates, news.NEWSLETTER_RATES_SQL),
    "newsletter_summary": (reports.newsletter_summary, news.NEWSLETTER_SUMMARY_SQL),
    "newsletter_kpis": (reports.newsletter_kpis, news.NEWSLETTER_KPIS_SQL),
    "top_campaigns": (reports.top_campaigns, news.TOP_CAMPAIGNS_SQL),
    "bottom_campaigns": (reports.bottom_campaigns, news.BOTTOM_CAMPAIGNS_SQL),
    "social_kpis": (reports.social_kpis, social.SOCIAL_KPIS_SQL),
    "social_monthly": (reports.social_monthly, social.SOCIAL_MONTHLY_SQL),
    "social_by_platform": (reports.social_by_platform, social.SOCIAL_BY_PLATFORM_SQL),
    "post_performance": (reports.post_performance, social.POST_PERFORMANCE_SQL),
    "post_type_performance": (reports.post_type_performance, social.POST_TYPE_PERFORMANCE_SQL),
    "top_posts": (reports.top_posts, social.TOP_POSTS_SQL),
    "post_lookup": (reports.post_lookup, social.POST_LOOKUP_SQL),
    "follower_series": (reports.follower_series, social.FOLLOWER_SERIES_SQL),
    "follower_growth": (reports.follower_growth, social.FOLLOWER_GROWTH_SQL),
    "follower_share": (reports.follower_share, social.FOLLOWER_SHARE_SQL),
    "follower_trend_30d": (reports.follower_trend_30d, social.FOLLOWER_TREND_30D_SQL),
    "appointments_by_service": (reports.appointments_by_service, appts.APPOINTMENTS_BY_SERVICE_SQL),
    "appointment_kpis": (reports.appointment_kpis, appts.APPOINTMENT_KPIS_SQL),
    "appointments_monthly": (reports.appointments_monthly, appts.APPOINTMENTS_MONTHLY_SQL),
    "appointments_monthly_mean": (reports.appointments_monthly_mean, appts.APPOINTMENTS_MONTHLY_MEAN_SQL),
    "top_services": (reports.top_services, appts.TOP_SERVICES_SQL),
    "appointment_total": (reports.appointment_total, appts.APPOINTMENT_TOTAL_SQL),
    "latest_month_snapshot": (reports.latest_month_snapshot, score.LATEST_MONTH_SNAPSHOT_SQL),
    "cohort_retention": (reports.cohort_retention, loyalty.COHORT_RETENTION_SQL),
    "coupon_code_normalised": (reports.coupon_code_normalised, cp.COUPON_CODE_NORMALISED_SQL),
    "member_movements": (reports.member_movements, loyalty.MEMBER_MOVEMENTS_SQL),
    "member_rfm_scores": (reports.member_rfm_scores, loyalty.MEMBER_RFM_SCORES_SQL),
    "deal_affinity": (reports.deal_affinity, loyalty.DEAL_AFFINITY_SQL),
    "deal_recommendations": (reports.deal_recommendations, loyalty.DEAL_RECOMMENDATIONS_SQL),
}

# Reports whose row order is fully determined (ties broken by keys).
ORDERED = {
    "coupon_codes", "member_growth", "members_by_city", "member_growth_mom", "member_growth_cumulative",
    "revenue_monthly", "top_cities", "social_by_platform", "post_type_performance", "appointments_by_service",
    "appointments_monthly", "top_services", "coupon_monthly", "social_monthly", "member_movements",
}


def _duck_rows(con, sql):
    out = []
    for r in con.execute(sql).fetchall():
        row = []
        for v in r:
            if isinstance(v, decimal.Decimal):
                v = float(v)
            if isinstance(v, dt.datetime):
                v = v.replace(tzinfo=None)
            row.append(v)
        out.append(row)
    from tests.conftest import _norm

    return [tuple(_norm(v) for v in r) for r in out]


@pytest.mark.parametrize("data_dir", data_dirs(), ids=["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, data_dir, name):
    job, sql = CASES[name]
    actual = rows_of(job(spark, data_dir))
    expected = _duck_rows(duck(data_dir), sql)
    assert_same_rows(actual, expected, ordered=name in ORDERED)
