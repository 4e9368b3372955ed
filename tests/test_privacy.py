"""Erasing inactive members from small made-up tables, also after a stop halfway."""

import datetime as dt

import pytest

from salonlens.plans import privacy
from salonlens.sources.tables import INPUT_SCHEMAS
from salonlens.sources.warehouse import read_stored, replace_table
from tests.conftest import data_dirs, duck

OLD, NEW = dt.date(2024, 6, 29), dt.date(2024, 6, 30)
# Members 1, 2 and 7 are inactive; 9 is no member.
TABLES = {
    "members": [(1, "A", OLD, OLD), (1, "A", None, None), (2, "B", None, None), (3, "C", OLD, NEW), (4, "D", OLD, None), (5, "E", None, None), (7, "F", OLD, None)],
    "deal_uses": [(c, d, "PP1", "deal", None, 10, None) for c, d in ((1, OLD), (4, NEW), (9, OLD), (None, OLD), (1, None))],
    "appointments": [(5, dt.date(2030, 1, 1), "Cut", "Nee", None), (2, OLD, "Cut", "Nee", None)],
    "receipts": [(1, 5), (3, 5), (9, 5), (None, 5)],
    "segments": [(1, "VIP"), (1, "VIP"), (3, "VIP"), (9, "VIP")],
    "export_lines": [
        ("members/a.csv", 1, "\ufeffklantnummer;woonplaats\r"), ("members/a.csv", 2, " 1 ;A\r"), ("members/a.csv", 3, "3;C\r"), ("members/a.csv", 4, '"7";"F;G"'),
        ("deal_uses/b.csv", 1, "datum,categorie,klantnummer"), ("deal_uses/b.csv", 2, '1-1-2020,"a, ""b""",1\r'), ("deal_uses/b.csv", 3, "1-1-2020,,9"),
        ("posts/c.csv", 1, "titel"), ("posts/c.csv", 2, "1"), ("lost/d.csv", 2, "1;1"), ("deal_uses/b.csv", 4, ""),
    ],
}
REPORT = {("members", 7, 4, 0), ("deal_uses", 5, 0, 2), ("appointments", 2, 0, 1), ("receipts", 4, 0, 1), ("segments", 4, 2, 0), ("export_lines", 11, 2, 1)}


@pytest.fixture
def warehouse(spark, tmp_path):
    for name, rows in TABLES.items():
        fields = INPUT_SCHEMAS[name]
        plain = ", ".join(f"{f.name} {'long' if 'decimal' in f.dataType.simpleString() else f.dataType.simpleString()}" for f in fields)
        frame = spark.createDataFrame(rows, plain)
        replace_table(frame.select(*[frame[f.name].cast(f.dataType) for f in fields]), f"{tmp_path}/{name}")
    return str(tmp_path)


def _check(spark, warehouse):
    table = {name: read_stored(spark, f"{warehouse}/{name}") for name in [*TABLES, "customer_360"]}
    assert {r.customer_id for r in table["members"].collect()} == {r.customer_id for r in table["customer_360"].collect()} == {3, 4, 5}
    assert sorted(str(r.customer_id) for r in table["deal_uses"].collect()) == ["4", "9", "None", "None", "None"]
    assert sum(r.revenue for r in table["deal_uses"].collect()) == 50 and sum(r.revenue for r in table["receipts"].collect()) == 20
    lines = {tuple(r) for r in table["export_lines"].collect()}
    gone = {TABLES["export_lines"][i] for i in (1, 3, 5)}
    assert lines == set(TABLES["export_lines"]) - gone | {("deal_uses/b.csv", 2, '1-1-2020,"a, ""b""",\r')}


def test_numbers_are_erased_once(spark, warehouse):
    assert {tuple(r) for r in privacy.erase(spark, warehouse).collect()} == REPORT
    _check(spark, warehouse)
    assert all(r.deleted == r.anonymised == 0 for r in privacy.erase(spark, warehouse).collect())
    _check(spark, warehouse)


def test_the_next_run_completes_one_that_stopped(spark, warehouse, monkeypatch):
    def stopping(df, path):
        if path.endswith("/receipts"):
            raise OSError("stopped")
        return replace_table(df, path)

    with monkeypatch.context() as patch:
        patch.setattr(privacy, "replace_table", stopping)
        with pytest.raises(OSError):
            privacy.erase(spark, warehouse)
    assert read_stored(spark, f"{warehouse}/receipts").count() == 4
    privacy.erase(spark, warehouse)
    _check(spark, warehouse)


@pytest.mark.parametrize("data_dir", data_dirs(), ids=["sf0.01", "odd"])
def test_counts_match_plain_sql(spark, data_dir):
    found = {r.table_name: tuple(r)[1:] for r in privacy.erase_inactive_members(spark, data_dir).collect()}
    con = duck(data_dir)
    con.execute("""CREATE TABLE gone AS SELECT customer_id AS n FROM members GROUP BY 1 HAVING NOT coalesce(
        bool_or(signup_date >= DATE '2024-06-30') OR bool_or(last_purchase >= DATE '2024-06-30'), false)
        EXCEPT SELECT customer_id FROM deal_uses WHERE date >= DATE '2024-06-30' EXCEPT SELECT customer_id FROM appointments WHERE date >= DATE '2024-06-30'""")
    for name, column in privacy.NUMBERS.items():
        if column:
            rows, hit = con.execute(f"SELECT count(*), count(*) FILTER ({column} IN (SELECT n FROM gone)) FROM {name}").fetchone()
            assert found[name] == ((rows, hit, 0) if name in ("members", "segments") else (rows, 0, hit)), name
