"""Monthly marts refreshed month by month equal marts computed anew."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from salonlens.plans import ingest, monthly
from salonlens.sources import read_table
from salonlens.sources.tables import INPUT_SCHEMAS
from salonlens.sources.warehouse import append_rows, read_stored, replace_table
from tests.conftest import assert_same_rows, data_dirs, rows_of

# Made-up exports: one accepted file, one with a missing column.
LINES = [
    ("appointments/export_a.csv", 1, "klantnummer;datum;dienst;geannuleerd;categorie"),
    ("appointments/export_a.csv", 2, "1;7-5-2025;Knippen;Nee;Haar"),
    ("appointments/export_a.csv", 3, "1;onbekend;Knippen;Nee;Haar"),
    ("appointments/export_b.csv", 1, "datum;dienst"),
    ("appointments/export_b.csv", 2, "7-9-2025;Knippen"),
]


def files_of(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names}


@pytest.fixture
def shop(spark, tmp_path):
    warehouse, marts_dir = str(tmp_path / "warehouse"), str(tmp_path / "marts")
    for table in ("coupons", "members", "deal_uses", "posts", "appointments"):
        replace_table(spark.createDataFrame([], INPUT_SCHEMAS[table]), f"{warehouse}/{table}")
    days = [dt.date(2025, 4, 30), dt.date(2025, 5, 1), dt.date(2025, 5, 31), dt.date(2025, 6, 1), None]
    rows = [(1, day, "Knippen", "Nee", "Haar") for day in days]
    append_rows(spark.createDataFrame(rows, INPUT_SCHEMAS["appointments"]), f"{warehouse}/appointments")
    monthly.refresh_months(spark, warehouse, marts_dir)
    return warehouse, marts_dir


def bookings(spark, marts_dir):
    return {r.month and r.month.month: r.bookings for r in monthly.read_monthly(spark, marts_dir, "appointments_monthly").collect()}


def test_only_touched_months_are_written(spark, shop):
    warehouse, marts_dir = shop
    before = files_of(marts_dir)
    lines = spark.createDataFrame(LINES, INPUT_SCHEMAS["export_lines"])
    out = monthly.append_and_refresh(spark, lines, warehouse, marts_dir).where("mart = 'appointments_monthly'").collect()
    assert {(r.month and r.month.month, r.value, r.refreshed) for r in out} == {(4, 1, False), (5, 3, True), (6, 1, False), (None, 2, True)}
    after = files_of(marts_dir)
    assert before.items() <= after.items()
    parts = {p.split("part=")[1].split("/")[0] for p in after.keys() - before.keys() if "part=" in p}
    assert parts == {"2025-05", "none"}


def test_a_failed_refresh_keeps_the_old_marts_and_its_months_pending(spark, shop, monkeypatch):
    warehouse, marts_dir = shop
    old = bookings(spark, marts_dir)
    lines = spark.createDataFrame(LINES, INPUT_SCHEMAS["export_lines"])
    working = monthly.MONTHLY_MARTS["appointments_monthly"]
    failing = working._replace(report=lambda rows: working.report(rows).withColumn("bookings", F.expr("raise_error('made up')")))
    monkeypatch.setitem(monthly.MONTHLY_MARTS, "appointments_monthly", failing)
    with pytest.raises(Exception, match="made up"):
        monthly.append_and_refresh(spark, lines, warehouse, marts_dir)
    monkeypatch.setitem(monthly.MONTHLY_MARTS, "appointments_monthly", working)
    assert bookings(spark, marts_dir) == old == {4: 1, 5: 2, 6: 1, None: 1}
    monthly.refresh_months(spark, warehouse, marts_dir)
    assert bookings(spark, marts_dir) == {4: 1, 5: 3, 6: 1, None: 2}


def test_month_filter_reaches_the_scan(spark, shop):
    rows = read_stored(spark, f"{shop[0]}/appointments")
    months = [dt.date(2024, 12, 1), dt.date(2025, 1, 1), dt.date(9999, 12, 1)]
    chosen = rows.where(monthly.in_months(F.col("date"), months))
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(date,2024-12-01),LessThan(date,2025-02-01)" in plan
    assert rows.where(monthly.in_months(F.col("date"), [])).count() == 0


@pytest.mark.parametrize("data_dir", data_dirs())
def test_equals_marts_computed_anew(spark, data_dir, tmp_path):
    warehouse, marts_dir = str(tmp_path / "warehouse"), str(tmp_path / "marts")
    ingest.stage_inputs(spark, data_dir, warehouse)
    names = sorted(r[0] for r in read_table(spark, data_dir, "export_lines").select("file_name").distinct().collect())
    for files in (names[::2], names[1::2]):
        out = monthly.mart_refresh_incremental(spark, data_dir, files, warehouse, marts_dir)
    for name, mart in monthly.MONTHLY_MARTS.items():
        anew = mart.report(read_stored(spark, f"{warehouse}/{mart.table}"))
        assert_same_rows(rows_of(monthly.read_monthly(spark, marts_dir, name)), rows_of(anew))
        assert out.where(F.col("mart") == name).count() == anew.count() * (len(anew.columns) - 1)
    assert {r[0] for r in out.select("refreshed").distinct().collect()} == {True, False}
