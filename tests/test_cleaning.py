"""Cleaning CSV exports read with Spark's CSV reader (invented files)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salonlens.operators import cleaning
from salonlens.functions import parse_dmy, is_dmy_failure

# A made-up export: BOM, CRLF, ';', decimal commas, a filler column, codes with leading zeros.
EXPORT = (
    "\ufeffdatum;pricing_code;omzet;aantal;;notitie\r\n"
    "7-5-2026;0042;1,5;3;;a\r\n"
    "07-05-2026;0043;-2;4;;\"b;c\"\r\n"
    "31-02-2026;0044;;5;;\r\n"
    ";;;;;\r\n"
)


@pytest.fixture()
def export_file(tmp_path):
    path = tmp_path / "deal_uses.csv"
    path.write_bytes(EXPORT.encode("utf-8"))
    return str(path)


def test_read_and_clean(spark, export_file):
    raw = cleaning.read_export(spark, export_file, ";")
    assert raw.columns[0] == "datum"
    clean = cleaning.drop_filler_columns(raw)
    assert clean.columns == ["datum", "pricing_code", "omzet", "aantal", "notitie"]
    assert cleaning.import_summary(clean) == (4, 5)
    verdict = cleaning.profile_numeric_columns(clean)
    assert verdict == {"datum": False, "pricing_code": False, "omzet": True, "aantal": True, "notitie": False}
    typed = cleaning.coerce_numeric_columns(cleaning.parse_date_columns(clean, ["datum", "missing"]), verdict)
    rows = typed.orderBy(F.asc_nulls_last("pricing_code")).collect()
    assert [r.datum for r in rows] == [dt.date(2026, 5, 7), dt.date(2026, 5, 7), None, None]
    assert [r.omzet for r in rows] == [1.5, -2.0, None, None]
    assert rows[1].notitie == "b;c"
    audit = {r.column: (r.present, r.failures) for r in cleaning.date_parse_failures(clean, ["datum", "missing"]).collect()}
    assert audit == {"datum": (True, 1), "missing": (False, 0)}


def test_import_csv_replaces_table_and_refuses_empty(spark, export_file, tmp_path):
    table = str(tmp_path / "table")
    out = cleaning.import_csv(spark, export_file, table, ["datum"], drop_blank_rows=True)
    assert out.count() == 3
    header_only = tmp_path / "empty.csv"
    header_only.write_text("datum;omzet\r\n")
    with pytest.raises(ValueError):
        cleaning.import_csv(spark, str(header_only), table, ["datum"])
    assert spark.read.parquet(table).count() == 3


@pytest.mark.parametrize(
    "values, numeric",
    [
        (["1,5", "-2", " "], True),
        (["0123", "5"], False),
        (["1.234,5"], False),
        (["1e3"], False),
        (["+1"], False),
        ([".5"], False),
        (["", " "], False),
    ],
)
def test_numeric_rule(spark, values, numeric):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert cleaning.profile_numeric_columns(df) == {"v": numeric}


def test_day_first_dates(spark):
    df = spark.createDataFrame([("7-5-2026",), ("07-05-2026",), ("31-02-2026",), ("",), (" 1-1-2026",), ("2026-01-01",), ("1-1-26",)], "s string")
    rows = df.select(parse_dmy("s").alias("d"), is_dmy_failure("s").alias("bad")).collect()
    assert [r.d for r in rows] == [dt.date(2026, 5, 7), dt.date(2026, 5, 7), None, None, None, None, None]
    assert [r.bad for r in rows] == [False, False, True, False, True, True, True]


def test_missing_marks_dotted_names_and_one_column(spark, tmp_path):
    (tmp_path / "two.csv").write_text("a.b;n\n01-02-2025;1,5\nNA;NA\n")
    (tmp_path / "one.csv").write_text("n\n1\n\n2\n")
    two = cleaning.import_csv(spark, str(tmp_path / "two.csv"), str(tmp_path / "two"), ["a.b"])
    assert [tuple(r) for r in two.orderBy("n").collect()] == [(None, None), (dt.date(2025, 2, 1), 1.5)]
    one = cleaning.import_csv(spark, str(tmp_path / "one.csv"), str(tmp_path / "one"), [], drop_blank_rows=True)
    assert sorted(r.n for r in one.collect()) == [1.0, 2.0]
