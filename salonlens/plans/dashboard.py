"""The dashboard's start: every figure and table its tabs show.

The marts are refreshed first; figures that a mart already holds are read
from it (``deal_totals`` from the stored deal performance, ``top_cities``
from the stored revenue per city, the growth trends from the stored monthly
signups), the rest come from the input tables and the web event log, whose
sessions are built once per period shown.  ``dashboard_load`` stores all
figures; ``dashboard_changes`` stores those that new exports can change before
and after the exports are appended, and tells how the headlines moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salonlens.functions import pct, round_half_even
from salonlens.operators import appointments as appts
from salonlens.operators import coupons as cp
from salonlens.operators import members as mem
from salonlens.operators import newsletters as news
from salonlens.operators import pilot
from salonlens.operators import revenue as rev
from salonlens.operators import scorecard as score
from salonlens.operators import social, web
from salonlens.plans.ingest import append_files, stage_inputs
from salonlens.plans.marts import Loader, folder_loader, mart_builders, refresh, warehouse_loader
from salonlens.sources import read_table
from salonlens.sources.tables import new_work_dir
from salonlens.sources.warehouse import read_stored, store_tables

# The one-row figures whose change is reported.
HEADLINES = [
    "coupon_kpis", "member_kpis", "deal_totals", "customer_behaviour",
    "newsletter_summary", "newsletter_kpis", "social_kpis", "appointment_kpis",
]


def _growth_trends(growth: DataFrame) -> tuple[DataFrame, DataFrame]:
    order = Window.orderBy("month")
    previous = F.lag("new_members").over(order)
    mom = growth.select(
        "month", "new_members",
        round_half_even(pct(F.col("new_members") - previous, previous), 1).alias("change_pct"),
    )
    cumulative = growth.select(
        "month", "new_members",
        F.sum("new_members").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cumulative"),
    )
    return mom, cumulative


def shop_figures(t: Loader, marts: Loader, as_of=mem.DEFAULT_AS_OF) -> dict[tuple[str, str], DataFrame]:
    """The figures that come from the shop's exports, by (tab, figure)."""
    mom, cumulative = _growth_trends(marts("member_growth"))
    return {
        ("home", "kpi_scorecard"): score.kpi_scorecard(t("deal_uses"), t("newsletters"), t("appointments")),
        ("home", "revenue_trend"): rev.revenue_trend(t("deal_uses")),
        ("home", "signup_trend_7d"): mem.signup_trend_7d(t("members"), as_of),
        ("coupons", "coupon_kpis"): marts("coupon_kpis"),
        ("coupons", "coupon_monthly"): marts("coupon_monthly"),
        ("coupons", "coupon_performance"): marts("coupon_performance"),
        ("coupons", "coupon_codes"): cp.coupon_codes(t("coupons")),
        ("coupons", "coupon_detail"): cp.coupon_detail(t("coupons")),
        ("coupons", "coupon_scorecard"): cp.coupon_scorecard(t("coupons")),
        ("members", "member_activity"): marts("member_activity"),
        ("members", "member_status_90d"): mem.member_status_90d(t("members"), as_of),
        ("members", "member_growth"): marts("member_growth"),
        ("members", "member_growth_mom"): mom,
        ("members", "members_by_city"): marts("members_by_city"),
        ("members", "member_kpis"): marts("member_kpis"),
        ("deals", "deal_performance"): marts("deal_performance"),
        ("deals", "deal_totals"): rev.deal_totals(marts("deal_performance")),
        ("deals", "revenue_monthly"): marts("revenue_monthly"),
        ("deals", "revenue_by_city"): marts("revenue_by_city"),
        ("deals", "top_cities"): marts("revenue_by_city").orderBy(F.desc_nulls_last("revenue"), "city").limit(10),
        ("cohorts", "member_growth_cumulative"): cumulative,
        ("cohorts", "retention_split"): rev.retention_split(t("deal_uses")),
        ("cohorts", "appointments_monthly"): appts.appointments_monthly(t("appointments")),
        ("cohorts", "latest_month_snapshot"): score.latest_month_snapshot(t("members"), t("appointments")),
        ("newsletters", "newsletter_rates"): news.newsletter_rates(marts("stage_newsletters")),
        ("newsletters", "newsletter_summary"): news.newsletter_summary(marts("stage_newsletters")),
        ("newsletters", "top_campaigns"): news.top_campaigns(marts("stage_newsletters")),
        ("newsletters", "bottom_campaigns"): news.bottom_campaigns(marts("stage_newsletters")),
        ("social", "social_kpis"): marts("social_kpis"),
        ("social", "social_monthly"): marts("social_monthly"),
        ("social", "social_by_platform"): marts("social_by_platform"),
        ("social", "post_performance"): marts("post_performance").orderBy(F.desc_nulls_last("engagement_rate")),
        ("social", "post_type_performance"): marts("post_type_performance"),
        ("social", "top_posts"): marts("top_posts").orderBy(F.desc_nulls_last("views")),
        ("social", "post_lookup"): social.post_lookup(t("posts")),
        ("followers", "follower_series"): marts("follower_series"),
        ("followers", "follower_growth"): marts("follower_growth"),
        ("followers", "follower_share"): social.follower_share(t("followers")),
        ("followers", "follower_trend_30d"): social.follower_trend_30d(t("followers")),
        ("appointments", "appointments_by_service"): appts.appointments_by_service(t("appointments")),
        ("appointments", "appointment_kpis"): appts.appointment_kpis(t("appointments")),
        ("appointments", "appointments_monthly_mean"): appts.appointments_monthly_mean(t("appointments")),
        ("appointments", "top_services"): appts.top_services(t("appointments")),
    }


def web_figures(events: DataFrame) -> dict[tuple[str, str], DataFrame]:
    """The figures that come from the web event log, by (tab, figure)."""
    work = new_work_dir(events.sparkSession, "dashboard-sessions")
    store_tables({
        f"{work}/month": web.sessionize(web.range_events(events)),
        f"{work}/pilot": pilot.period_sessions(pilot.tag_periods(events)),
    })
    month, periods = (read_stored(events.sparkSession, f"{work}/{name}") for name in ("month", "pilot"))
    return {
        ("web", "web_kpis"): web.web_kpis(events, sessions=month),
        ("web", "web_daily"): web.web_daily(events, sessions=month),
        ("web", "web_top_pages"): web.web_top_pages(events),
        ("web", "web_top_sources"): web.web_top_sources(events, sessions=month),
        ("web", "web_devices"): web.web_devices(events),
        ("web", "web_search_terms"): web.web_search_terms(events),
        ("funnel", "funnel_conversion"): web.funnel_conversion(events),
        ("pilot", "pilot_kpis"): pilot.pilot_kpis(events, sessions=periods),
        ("pilot", "pilot_funnels"): pilot.pilot_funnels(events),
        ("pilot", "pilot_devices"): pilot.pilot_devices(events, sessions=periods),
        ("pilot", "pilot_daily"): pilot.pilot_daily(events, sessions=periods),
        ("pilot", "pilot_lift"): pilot.pilot_lift(events, sessions=periods),
        ("pilot", "pilot_conclusion"): pilot.pilot_conclusion(events, sessions=periods),
    }


def dashboard_load(
    spark: SparkSession,
    data_dir: str,
    as_of=mem.DEFAULT_AS_OF,
    marts_dir: str | None = None,
    figures_dir: str | None = None,
) -> DataFrame:
    """Refresh the marts (unless a marts folder is given) and compute every figure.

    Each figure is stored as ``<figures_dir>/<tab>/<figure>`` for the dashboard
    to read; the folder is a new one of this run unless given.  Returns
    (tab, figure, rows): one row per figure with its stored row count.
    """
    inputs = folder_loader(spark, data_dir)
    if marts_dir is None:
        marts_dir = new_work_dir(spark, "dashboard")
        refresh(spark, inputs, marts_dir, as_of).collect()
    marts = warehouse_loader(spark, marts_dir)
    figures = shop_figures(inputs, marts, as_of) | web_figures(inputs("web_events"))
    figures["deals", "revenue_by_segment"] = marts("revenue_by_segment")
    figures_dir = figures_dir or new_work_dir(spark, "figures")
    store_tables({f"{figures_dir}/{tab}/{name}": df for (tab, name), df in figures.items()})
    out = None
    for tab, name in figures:
        df = spark.read.parquet(f"{figures_dir}/{tab}/{name}")
        counted = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(tab).alias("tab"), F.lit(name).alias("figure"), "rows"
        )
        out = counted if out is None else out.unionByName(counted)
    return out


def store_shop_figures(spark: SparkSession, warehouse: str, figures_dir: str, as_of=mem.DEFAULT_AS_OF) -> None:
    """Compute all figures that exports can change from a warehouse's tables and store them by name."""
    stored = warehouse_loader(spark, warehouse)

    def inputs(name: str) -> DataFrame:
        # An export row without a customer number is no member.
        return stored(name).where(F.col("customer_id").isNotNull()) if name == "members" else stored(name)

    store_tables({f"{figures_dir}/customer_360": mem.customer_360(inputs("members"), inputs("deal_uses"))})
    builders = mart_builders(inputs, lambda name: read_stored(spark, f"{figures_dir}/{name}"), as_of)
    figures = {name: df for (_, name), df in shop_figures(inputs, lambda name: builders[name](), as_of).items()}
    figures |= {name: builders[name]() for name in ("customer_behaviour", "newsletter_kpis")}
    store_tables({f"{figures_dir}/{name}": df for name, df in figures.items()})


def headlines(spark: SparkSession, figures_dir: str, column: str) -> DataFrame:
    """figure, measure and value (named ``column``) of every stored headline figure."""
    found = None
    for name in HEADLINES:
        figure = read_stored(spark, f"{figures_dir}/{name}")
        values = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias(column)) for c in figure.columns]
        rows = figure.select(F.lit(name).alias("figure"), F.inline(F.array(*values)))
        found = rows if found is None else found.unionByName(rows)
    return found


def dashboard_changes(
    spark: SparkSession, data_dir: str, as_of=mem.DEFAULT_AS_OF, warehouse: str | None = None, figures_dir: str | None = None
) -> DataFrame:
    """Append new exports and report every headline measure before and after.

    All figures are stored under ``<figures_dir>/before`` and ``<figures_dir>/after``.  Without a
    warehouse, a fresh one is made from the data folder's input tables.
    """
    if warehouse is None:
        warehouse = new_work_dir(spark, "changes-inputs")
        stage_inputs(spark, data_dir, warehouse)
    figures_dir = figures_dir or new_work_dir(spark, "changes")
    store_shop_figures(spark, warehouse, f"{figures_dir}/before", as_of)
    append_files(spark, read_table(spark, data_dir, "export_lines"), warehouse)
    store_shop_figures(spark, warehouse, f"{figures_dir}/after", as_of)
    before = headlines(spark, f"{figures_dir}/before", "before")
    return before.join(headlines(spark, f"{figures_dir}/after", "after"), ["figure", "measure"])
