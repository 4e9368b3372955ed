"""Web analytics and pilot jobs over the ``web_events`` table of a data folder."""

from pyspark.sql import DataFrame

from salonlens.operators import journeys, pilot, web
from salonlens.sources import read_table
from salonlens.sources.tables import new_work_dir
from salonlens.streaming import compaction


def _events(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "web_events")


def web_sessions(spark, data_dir, gap_minutes: int = 30, start=None, end=None) -> DataFrame:
    return web.web_sessions(_events(spark, data_dir), gap_minutes, start, end)


def web_kpis(spark, data_dir, start=web.DEFAULT_START, end=web.DEFAULT_END) -> DataFrame:
    return web.web_kpis(_events(spark, data_dir), start, end)


def web_daily(spark, data_dir, start=web.DEFAULT_START, end=web.DEFAULT_END) -> DataFrame:
    return web.web_daily(_events(spark, data_dir), start, end)


def web_top_pages(spark, data_dir, start=web.DEFAULT_START, end=web.DEFAULT_END, k: int = 20) -> DataFrame:
    return web.web_top_pages(_events(spark, data_dir), start, end, k)


def web_top_sources(spark, data_dir, start=web.DEFAULT_START, end=web.DEFAULT_END, k: int = 20) -> DataFrame:
    return web.web_top_sources(_events(spark, data_dir), start, end, k)


def web_devices(spark, data_dir, start=web.DEFAULT_START, end=web.DEFAULT_END) -> DataFrame:
    return web.web_devices(_events(spark, data_dir), start, end)


def web_search_terms(spark, data_dir, start=web.DEFAULT_START, end=web.DEFAULT_END, k: int = 10) -> DataFrame:
    return web.web_search_terms(_events(spark, data_dir), start, end, k)


def funnel_counts(spark, data_dir, start=web.DEFAULT_START, end=web.DEFAULT_END) -> DataFrame:
    return web.funnel_counts(_events(spark, data_dir), start, end)


def funnel_conversion(spark, data_dir, start=web.DEFAULT_START, end=web.DEFAULT_END) -> DataFrame:
    return web.funnel_conversion(_events(spark, data_dir), start, end)


def pilot_kpis(spark, data_dir, before=pilot.BEFORE, after=pilot.AFTER) -> DataFrame:
    return pilot.pilot_kpis(_events(spark, data_dir), before, after)


def pilot_funnels(spark, data_dir, before=pilot.BEFORE, after=pilot.AFTER) -> DataFrame:
    return pilot.pilot_funnels(_events(spark, data_dir), before, after)


def pilot_devices(spark, data_dir, before=pilot.BEFORE, after=pilot.AFTER) -> DataFrame:
    return pilot.pilot_devices(_events(spark, data_dir), before, after)


def pilot_daily(spark, data_dir, before=pilot.BEFORE, after=pilot.AFTER) -> DataFrame:
    return pilot.pilot_daily(_events(spark, data_dir), before, after)


def pilot_lift(spark, data_dir, before=pilot.BEFORE, after=pilot.AFTER) -> DataFrame:
    return pilot.pilot_lift(_events(spark, data_dir), before, after)


def pilot_conclusion(spark, data_dir, before=pilot.BEFORE, after=pilot.AFTER) -> DataFrame:
    return pilot.pilot_conclusion(_events(spark, data_dir), before, after)


def pilot_significance(spark, data_dir, before=pilot.BEFORE, after=pilot.AFTER) -> DataFrame:
    return pilot.pilot_significance(_events(spark, data_dir), before, after)


def web_daily_users_approx(spark, data_dir) -> DataFrame:
    return web.web_daily_users_approx(_events(spark, data_dir))


def stored_sessions(spark, data_dir, path: str | None = None) -> DataFrame:
    """The sessions of the whole log, built once and stored for the reports that look at them repeatedly."""
    path = path or f"{new_work_dir(spark, 'web-sessions')}/sessions"
    web_sessions(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def purchase_attribution(spark, data_dir, lookback_days: int = 90, sessions: DataFrame | None = None) -> DataFrame:
    sessions = stored_sessions(spark, data_dir) if sessions is None else sessions
    return journeys.purchase_attribution(_events(spark, data_dir), sessions, lookback_days)


def abandoned_carts(spark, data_dir, sessions: DataFrame | None = None) -> DataFrame:
    sessions = stored_sessions(spark, data_dir) if sessions is None else sessions
    return journeys.abandoned_carts(_events(spark, data_dir), sessions)


def sessions_compaction(spark, data_dir, path: str | None = None) -> DataFrame:
    """The current sessions of the live job's log, stored as one table."""
    log = read_table(spark, data_dir, "session_versions")
    return compaction.compact(log, path or f"{new_work_dir(spark, 'current-sessions')}/sessions")
