"""Report jobs over the input tables of one data folder.

Each job reads only the tables it needs (Spark prunes the columns it does
not use) and returns the report as a lazy DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from salonlens.operators import appointments as appts
from salonlens.operators import churn
from salonlens.operators import coupons as cp
from salonlens.operators import forecast
from salonlens.operators import loyalty
from salonlens.operators import members as mem
from salonlens.operators import newsletters as news
from salonlens.operators import revenue as rev
from salonlens.operators import scorecard as score
from salonlens.operators import social
from salonlens.sources import read_table

AS_OF = mem.DEFAULT_AS_OF


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# Coupons
def coupon_kpis(spark, data_dir) -> DataFrame:
    return cp.coupon_kpis(_t(spark, data_dir, "coupons"))


def coupon_monthly(spark, data_dir) -> DataFrame:
    return cp.coupon_monthly(_t(spark, data_dir, "coupons"))


def coupon_performance(spark, data_dir) -> DataFrame:
    return cp.coupon_performance(_t(spark, data_dir, "coupons"))


def coupon_code_normalised(spark, data_dir) -> DataFrame:
    return cp.coupon_code_normalised(_t(spark, data_dir, "coupons"))


def coupon_codes(spark, data_dir) -> DataFrame:
    return cp.coupon_codes(_t(spark, data_dir, "coupons"))


def coupon_detail(spark, data_dir, code: str = "CP00001") -> DataFrame:
    return cp.coupon_detail(_t(spark, data_dir, "coupons"), code)


def coupon_scorecard(spark, data_dir, code: str | None = None) -> DataFrame:
    return cp.coupon_scorecard(_t(spark, data_dir, "coupons"), code)


# Members
def member_activity(spark, data_dir, as_of=AS_OF) -> DataFrame:
    return mem.member_activity(_t(spark, data_dir, "members"), as_of)


def member_status_90d(spark, data_dir, as_of=AS_OF) -> DataFrame:
    return mem.member_status_90d(_t(spark, data_dir, "members"), as_of)


def member_growth(spark, data_dir) -> DataFrame:
    return mem.member_growth(_t(spark, data_dir, "members"))


def member_growth_mom(spark, data_dir) -> DataFrame:
    return mem.member_growth_mom(_t(spark, data_dir, "members"))


def member_growth_cumulative(spark, data_dir) -> DataFrame:
    return mem.member_growth_cumulative(_t(spark, data_dir, "members"))


def members_by_city(spark, data_dir) -> DataFrame:
    return mem.members_by_city(_t(spark, data_dir, "members"))


def signup_trend_7d(spark, data_dir, as_of=AS_OF) -> DataFrame:
    return mem.signup_trend_7d(_t(spark, data_dir, "members"), as_of)


def customer_360(spark, data_dir) -> DataFrame:
    return mem.customer_360(_t(spark, data_dir, "members"), _t(spark, data_dir, "deal_uses"))


def member_kpis(spark, data_dir, as_of=AS_OF) -> DataFrame:
    return mem.member_kpis(customer_360(spark, data_dir), as_of)


# Member deals and revenue
def revenue_total(spark, data_dir) -> DataFrame:
    return rev.revenue_total(_t(spark, data_dir, "deal_uses"))


def customer_count(spark, data_dir) -> DataFrame:
    return rev.customer_count(_t(spark, data_dir, "deal_uses"))


def revenue_by_city(spark, data_dir) -> DataFrame:
    return rev.revenue_by_city(customer_360(spark, data_dir))


def top_cities(spark, data_dir, k: int = 10) -> DataFrame:
    return rev.top_cities(customer_360(spark, data_dir), k)


def revenue_monthly(spark, data_dir) -> DataFrame:
    return rev.revenue_monthly(_t(spark, data_dir, "deal_uses"))


def revenue_trend(spark, data_dir) -> DataFrame:
    return rev.revenue_trend(_t(spark, data_dir, "deal_uses"))


def customer_behaviour(spark, data_dir) -> DataFrame:
    return rev.customer_behaviour(_t(spark, data_dir, "deal_uses"))


def retention_split(spark, data_dir) -> DataFrame:
    return rev.retention_split(_t(spark, data_dir, "deal_uses"))


def deal_performance(spark, data_dir) -> DataFrame:
    return rev.deal_performance(_t(spark, data_dir, "deal_uses"))


def deal_performance_signed(spark, data_dir) -> DataFrame:
    return rev.deal_performance_signed(_t(spark, data_dir, "deal_uses"))


def deal_totals(spark, data_dir) -> DataFrame:
    return rev.deal_totals(deal_performance(spark, data_dir))


def revenue_by_segment(spark, data_dir) -> DataFrame:
    return rev.revenue_by_segment(_t(spark, data_dir, "receipts"), _t(spark, data_dir, "segments"))


# Newsletters
def stage_newsletters(spark, data_dir) -> DataFrame:
    return news.stage_newsletters(_t(spark, data_dir, "newsletters"))


def newsletter_rates(spark, data_dir) -> DataFrame:
    return news.newsletter_rates(_t(spark, data_dir, "newsletters"))


def newsletter_summary(spark, data_dir) -> DataFrame:
    return news.newsletter_summary(_t(spark, data_dir, "newsletters"))


def newsletter_kpis(spark, data_dir) -> DataFrame:
    return news.newsletter_kpis(_t(spark, data_dir, "newsletters"))


def top_campaigns(spark, data_dir, k: int = 5) -> DataFrame:
    return news.top_campaigns(_t(spark, data_dir, "newsletters"), k)


def bottom_campaigns(spark, data_dir, k: int = 5) -> DataFrame:
    return news.bottom_campaigns(_t(spark, data_dir, "newsletters"), k)


# Social media
def social_kpis(spark, data_dir) -> DataFrame:
    return social.social_kpis(_t(spark, data_dir, "posts"))


def social_monthly(spark, data_dir) -> DataFrame:
    return social.social_monthly(_t(spark, data_dir, "posts"))


def social_by_platform(spark, data_dir) -> DataFrame:
    return social.social_by_platform(_t(spark, data_dir, "posts"))


def post_performance(spark, data_dir) -> DataFrame:
    return social.post_performance(_t(spark, data_dir, "posts"))


def post_type_performance(spark, data_dir) -> DataFrame:
    return social.post_type_performance(_t(spark, data_dir, "posts"))


def top_posts(spark, data_dir) -> DataFrame:
    return social.top_posts(_t(spark, data_dir, "posts"))


def post_lookup(spark, data_dir, n: int = 1) -> DataFrame:
    return social.post_lookup(_t(spark, data_dir, "posts"), n)


def follower_series(spark, data_dir) -> DataFrame:
    return social.follower_series(_t(spark, data_dir, "followers"))


def follower_growth(spark, data_dir) -> DataFrame:
    return social.follower_growth(_t(spark, data_dir, "followers"))


def follower_share(spark, data_dir) -> DataFrame:
    return social.follower_share(_t(spark, data_dir, "followers"))


def follower_trend_30d(spark, data_dir, days: int = 30) -> DataFrame:
    return social.follower_trend_30d(_t(spark, data_dir, "followers"), days)


# Appointments and the home page
def appointments_by_service(spark, data_dir) -> DataFrame:
    return appts.appointments_by_service(_t(spark, data_dir, "appointments"))


def appointment_kpis(spark, data_dir) -> DataFrame:
    return appts.appointment_kpis(_t(spark, data_dir, "appointments"))


def appointment_total(spark, data_dir) -> DataFrame:
    return appts.appointment_total(_t(spark, data_dir, "appointments"))


def appointments_monthly(spark, data_dir) -> DataFrame:
    return appts.appointments_monthly(_t(spark, data_dir, "appointments"))


def appointments_monthly_mean(spark, data_dir) -> DataFrame:
    return appts.appointments_monthly_mean(_t(spark, data_dir, "appointments"))


def top_services(spark, data_dir, k: int = 10) -> DataFrame:
    return appts.top_services(_t(spark, data_dir, "appointments"), k)


def booking_forecast(spark, data_dir, as_of=AS_OF, days: int = 28) -> DataFrame:
    return forecast.booking_forecast(_t(spark, data_dir, "appointments"), as_of, days)


def latest_month_snapshot(spark, data_dir) -> DataFrame:
    return score.latest_month_snapshot(_t(spark, data_dir, "members"), _t(spark, data_dir, "appointments"))


def kpi_scorecard(spark, data_dir) -> DataFrame:
    return score.kpi_scorecard(
        _t(spark, data_dir, "deal_uses"), _t(spark, data_dir, "newsletters"), _t(spark, data_dir, "appointments")
    )


# Loyalty
def cohort_retention(spark, data_dir) -> DataFrame:
    return loyalty.cohort_retention(_t(spark, data_dir, "members"), _t(spark, data_dir, "deal_uses"))


def member_movements(spark, data_dir, first: str = "2023-01", last: str = "2026-06") -> DataFrame:
    return loyalty.member_movements(_t(spark, data_dir, "members"), _t(spark, data_dir, "deal_uses"), first, last)


def member_rfm_scores(spark, data_dir) -> DataFrame:
    return loyalty.member_rfm_scores(_t(spark, data_dir, "members"), _t(spark, data_dir, "deal_uses"))


def deal_affinity(spark, data_dir) -> DataFrame:
    return loyalty.deal_affinity(_t(spark, data_dir, "deal_uses"))


def deal_recommendations(spark, data_dir, k: int = 5) -> DataFrame:
    return loyalty.deal_recommendations(_t(spark, data_dir, "members"), _t(spark, data_dir, "deal_uses"), k)


def member_churn_risk(spark, data_dir, as_of=AS_OF) -> DataFrame:
    tables = [_t(spark, data_dir, name) for name in ("members", "deal_uses", "appointments")]
    return churn.member_churn_risk(*tables, as_of=as_of)
