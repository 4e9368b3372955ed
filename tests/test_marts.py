"""Mart refresh, health check, nightly job and dashboard load."""

import os

from salonlens.plans import dashboard, marts, reports
from salonlens.sources.warehouse import replace_table
from tests.conftest import assert_same_rows, data_root, rows_of

DATA = os.path.join(data_root(), "sf0.001")


def test_refresh_stores_each_mart_as_its_report(spark, tmp_path):
    marts_dir = str(tmp_path / "marts")
    counts = {r.mart: r.rows for r in marts.refresh_marts(spark, DATA, marts_dir=marts_dir).collect()}
    assert list(counts) == marts.MARTS
    for name in marts.MARTS:
        stored = spark.read.parquet(f"{marts_dir}/{name}")
        direct = getattr(reports, name)(spark, DATA)
        assert stored.columns == direct.columns, name
        assert_same_rows(rows_of(stored), rows_of(direct))
        assert counts[name] == stored.count()


def test_refresh_twice_gives_same_marts(spark, tmp_path):
    marts_dir = str(tmp_path / "marts")
    first = sorted(marts.refresh_marts(spark, DATA, marts_dir=marts_dir).collect())
    second = sorted(marts.refresh_marts(spark, DATA, marts_dir=marts_dir).collect())
    assert first == second


def test_health_collects_failures(spark, tmp_path):
    marts_dir = str(tmp_path / "marts")
    marts.refresh_marts(spark, DATA, marts_dir=marts_dir).collect()
    # Break one mart by replacing it with a folder that holds no Parquet data.
    os.makedirs(tmp_path / "empty")
    (tmp_path / "empty" / "not-parquet.txt").write_text("made up for the test")
    replace_table(spark.read.text(str(tmp_path / "empty")), f"{marts_dir}/coupon_kpis")
    rows = {r.mart: r for r in marts.health(spark, marts_dir, ["coupon_kpis", "missing_mart", "member_kpis"]).collect()}
    assert rows["missing_mart"].readable is False and rows["missing_mart"].column_count is None
    assert rows["member_kpis"].readable is True
    assert rows["member_kpis"].column_types.startswith("members bigint, members_with_purchase bigint")
    assert rows["coupon_kpis"].column_types == "value string"


def test_replace_keeps_old_table_when_write_fails(spark, tmp_path):
    path = str(tmp_path / "t")
    replace_table(spark.range(3), path)
    bad = spark.range(3).selectExpr("raise_error('boom') AS id")
    try:
        replace_table(bad, path)
    except Exception:
        pass
    assert spark.read.parquet(path).count() == 3


def test_nightly_refresh_reports_all_steps(spark, tmp_path):
    out = marts.nightly_refresh(spark, DATA, warehouse=str(tmp_path / "wh")).collect()
    steps = {}
    for r in out:
        steps.setdefault(r.step, []).append(r)
    assert len(steps["refresh"]) == len(marts.MARTS) == len(steps["health"])
    assert all(r.ok for r in steps["health"])


def test_dashboard_load_counts_every_figure(spark):
    out = dashboard.dashboard_load(spark, DATA).collect()
    figures = {(r.tab, r.figure): r.rows for r in out}
    assert figures[("home", "kpi_scorecard")] == 5
    assert figures[("funnel", "funnel_conversion")] == 5
    assert figures[("pilot", "pilot_kpis")] == 2
    assert len(figures) == len(out)


def test_dashboard_stores_figures(spark, tmp_path):
    marts_dir, figures_dir = str(tmp_path / "marts"), str(tmp_path / "figures")
    marts.refresh_marts(spark, DATA, marts_dir=marts_dir).collect()
    out = {(r.tab, r.figure): r.rows for r in dashboard.dashboard_load(spark, DATA, marts_dir=marts_dir, figures_dir=figures_dir).collect()}
    stored = spark.read.parquet(f"{figures_dir}/home/kpi_scorecard")
    assert stored.count() == out[("home", "kpi_scorecard")] == 5
    assert_same_rows(rows_of(spark.read.parquet(f"{figures_dir}/deals/top_cities")), rows_of(reports.top_cities(spark, DATA)))
