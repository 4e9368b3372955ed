"""Export parsing checked against a plain-Python parser (the ``csv`` module)."""

import csv
import datetime as dt
import decimal
import os
import re

import pytest
from salonlens.plans import ingest as jobs
from salonlens.sources import read_table
from salonlens.sources.tables import INPUT_SCHEMAS
from tests.conftest import data_dirs


def _files(spark, data_dir):
    files = {}
    for r in read_table(spark, data_dir, "export_lines").collect():
        files.setdefault(r.file_name, {})[r.line_no] = r.line
    out = {}
    for name, lines in files.items():
        ordered = [lines[i] for i in sorted(lines)]
        cleaned = [re.sub("\r$", "", re.sub("^﻿", "", x)) for x in ordered]
        sep = ";" if ";" in cleaned[0] else ","
        rows = [next(csv.reader([x], delimiter=sep, quotechar='"')) if x else [""] for x in cleaned]
        out[name] = ([h.strip(" \t") for h in rows[0]], rows[1:])
    return out


def _valid_date(v):
    if not re.fullmatch(r"[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", v):
        return None
    d, m, y = map(int, v.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _cell(header, row, name):
    if name not in header:
        return None
    i = header.index(name)
    return row[i] if i < len(row) else None


def _blank(v):
    return v is None or v.strip(" \t") == ""


@pytest.fixture(scope="module", params=data_dirs(), ids=["sf0.01", "odd"])
def case(request, spark):
    return request.param, _files(spark, request.param)


def test_numeric_column_profile(spark, case):
    data_dir, files = case
    expected = set()
    for name, (header, rows) in files.items():
        for i, col in enumerate(header):
            if col == "":
                continue
            values = [(r[i] if i < len(r) else "").strip(" \t") for r in rows]
            filled = [v for v in values if v != ""]
            numeric = (
                bool(filled)
                and not any(re.match(r"0[0-9]", v) for v in filled)
                and all(re.fullmatch(r"-?[0-9]+\.?[0-9]*", v.replace(",", ".")) for v in filled)
            )
            expected.add((name, col, len(filled), numeric))
    actual = {tuple(r) for r in jobs.numeric_column_profile(spark, data_dir).collect()}
    assert actual == expected


def _typed(value, dtype):
    if _blank(value):
        return None
    t = value.strip(" \t")
    name = dtype.simpleString()
    if name == "string":
        return value
    if name == "date":
        return _valid_date(t)
    if name == "bigint":
        return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else None
    t = t.replace(".", "").replace(",", ".") if ("," in t and "." in t) else t.replace(",", ".")
    try:
        num = decimal.Decimal(t)
    except decimal.InvalidOperation:
        return None
    if not num.is_finite():
        return None
    if name == "double":
        return float(num)
    return float(num.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP))


def test_strict_import_of_odd_cells(spark, tmp_path):
    # Made-up lines, one oddity each.
    rows = ["datum;;platform;volgers", "1-2-2025;x;A;12", "1-2-2025;x;A;12,0", "31-2-2025;;A;1.2.3", "NA;; NA ;NA", ";;;;;;;;",
            "1-2-2025;x;A;12;", "1-2-2025", "", "1-2-2025;x;A; 7 ", '"1-2-2025";x;"A;B";"8"', "2025-02-01;x;A;+5"]
    lines = spark.createDataFrame([("followers/a.csv", i, r) for i, r in enumerate(rows, 1)], INPUT_SCHEMAS["export_lines"])
    out = {tuple(r)[1:] for r in jobs.load_strictly(spark, lines, str(tmp_path)).collect()}
    assert out == {
        (4, 1, "datum", "31-2-2025", "date"), (4, 4, "volgers", "1.2.3", "number"), (7, 0, None, None, "fields"),
        (12, 1, "datum", "2025-02-01", "date"), (12, 4, "volgers", "+5", "number"),
    }
    loaded = sorted(((r.platform, r.followers) for r in spark.read.parquet(f"{tmp_path}/followers").collect()), key=str)
    assert loaded == sorted([("A", 12), ("A", 12), ("A", 7), ("A;B", 8), (None, None), (None, None), (None, None), (None, None)], key=str)
