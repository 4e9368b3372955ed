"""The dashboard's headline figures before and after exports are appended."""

from pyspark.sql import functions as F

from salonlens.plans import dashboard, ingest, reports
from salonlens.sources.tables import table_path
from tests.conftest import data_dirs, data_root


def figures(spark, data_dir):
    return {
        (name, measure): None if value is None else float(value)
        for name in dashboard.HEADLINES
        for measure, value in getattr(reports, name)(spark, data_dir).first().asDict().items()
    }


def test_headlines_before_and_after(spark, tmp_path):
    data_dir = data_dirs()[0]
    out = dashboard.dashboard_changes(spark, data_dir, warehouse=None, figures_dir=str(tmp_path / "figures")).collect()
    assert {(r.figure, r.measure): r.before for r in out} == figures(spark, data_dir)
    # The tables with the accepted exports appended, as a data folder of their own.
    grown = str(tmp_path / "grown")
    ingest.append_exports(spark, data_dir, str(tmp_path / "appended"))
    for kind in ingest.ex.EXPORT_KINDS:
        rows = spark.read.parquet(table_path(data_dir, kind)).unionByName(spark.read.parquet(str(tmp_path / "appended" / kind)))
        if kind == "members":
            rows = rows.where(F.col("customer_id").isNotNull())
        rows.write.parquet(table_path(grown, kind))
    assert {(r.figure, r.measure): r.after for r in out} == figures(spark, grown)
    assert spark.read.parquet(str(tmp_path / "figures/after/coupon_detail")).columns
    assert any(r.before != r.after for r in out)


def test_nothing_changes_without_accepted_files(spark, tmp_path):
    # A made-up data folder whose only export has another layout.
    for kind in ingest.ex.EXPORT_KINDS:
        spark.read.parquet(table_path(data_root() + "/sf0.001", kind)).write.parquet(table_path(str(tmp_path), kind))
    lines = spark.createDataFrame([("members/a.csv", 1, "woonplaats"), ("members/a.csv", 2, "A")], "file_name string, line_no long, line string")
    lines.write.parquet(table_path(str(tmp_path), "export_lines"))
    out = dashboard.dashboard_changes(spark, str(tmp_path)).collect()
    assert out and all(r.before == r.after for r in out)
