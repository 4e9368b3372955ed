"""Cleaning a freshly read CSV export with Spark's CSV reader.

These steps work on a DataFrame of text columns as ``read_export`` returns
it: drop spreadsheet filler columns, parse day-month-year dates, decide which
text columns are numbers (one aggregation over all rows) and cast them.
"""

from __future__ import annotations

import re
import warnings
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salonlens.functions import parse_dmy
from salonlens.operators.ingest import LEADING_ZERO_PATTERN, NUMBER_PATTERN

# Names Spark or spreadsheets give to columns without a header name.
FILLER_PATTERNS = [r"^_c\d+$", r"^X(\.\d+)?$", r"^$"]
BLANKS = " \t"


def read_export(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read CSV export files with a header, every column as text.

    The reader handles ``\\r\\n`` line ends and quoted fields; a leading
    byte-order mark is removed from the first column name, and ``NA`` is NULL.
    A missing path raises an error.
    """
    df = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    renamed = [c.lstrip("\ufeff").strip(BLANKS) for c in df.columns]
    named = df.toDF(*renamed)
    return named.select(*[F.nullif(F.col(f"`{c}`"), F.lit("NA")).alias(c) for c in renamed])


def import_summary(df: DataFrame) -> tuple[int, int]:
    """(rows, columns) of an import; an input without rows is refused."""
    rows = df.count()
    if rows == 0:
        raise ValueError("the export holds no data rows; the existing table is kept")
    return rows, len(df.columns)


def drop_filler_columns(df: DataFrame) -> DataFrame:
    """Drop unnamed spreadsheet columns (``_c3``, ``X``, ``X.1``, …)."""
    keep = [c for c in df.columns if not any(re.match(p, c) for p in FILLER_PATTERNS)]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def parse_date_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Parse day-month-year text columns to dates; an absent column only warns."""
    present = [c for c in cols if c in df.columns]
    for c in cols:
        if c not in present:
            warnings.warn(f"date column {c!r} is not in the export", stacklevel=2)
    return df.withColumns({c: parse_dmy(F.btrim(F.col(f"`{c}`"), F.lit(BLANKS))) for c in present})


def date_parse_failures(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per expected date column: present, and non-blank values that are no date."""
    spark = df.sparkSession
    present = [c for c in cols if c in df.columns]
    if not present:
        return spark.createDataFrame([(c, False, 0) for c in cols], "column string, present boolean, failures bigint")
    counts = df.agg(
        *[
            F.count_if(
                (F.btrim(F.col(f"`{c}`"), F.lit(BLANKS)) != "") & parse_dmy(F.btrim(F.col(f"`{c}`"), F.lit(BLANKS))).isNull()
            ).alias(c)
            for c in present
        ]
    )
    stack = ", ".join(f"'{c}', `{c}`" for c in present)
    found = counts.selectExpr(f"stack({len(present)}, {stack}) AS (column, failures)").withColumn(
        "present", F.lit(True)
    )
    missing = spark.createDataFrame([(c, False, 0) for c in cols if c not in present], "column string, present boolean, failures bigint")
    return found.select("column", "present", "failures").unionByName(missing)


def profile_numeric_columns(df: DataFrame) -> dict[str, bool]:
    """Which text columns hold numbers: one aggregation over every row.

    A column is numeric when it has a non-blank value, no value with a
    leading zero (codes such as ``0042`` stay text) and every value, with
    ``,`` read as ``.``, matches a plain decimal number.  Only the verdict
    row comes back to the driver.
    """
    aggs = []
    for i, c in enumerate(df.columns):
        v = F.btrim(F.col(f"`{c}`"), F.lit(BLANKS))
        filled = v.isNotNull() & (v != "")
        aggs.append(
            (
                (F.count_if(filled) > 0)
                & ~F.coalesce(F.bool_or(filled & v.rlike(LEADING_ZERO_PATTERN)), F.lit(False))
                & F.coalesce(F.bool_and(F.when(filled, F.translate(v, ",", ".").rlike(NUMBER_PATTERN))), F.lit(True))
            ).alias(f"c{i}")
        )
    if not aggs:
        return {}
    verdict = df.agg(*aggs).first()
    return {c: bool(verdict[f"c{i}"]) for i, c in enumerate(df.columns)}


def coerce_numeric_columns(df: DataFrame, numeric: dict[str, bool] | None = None) -> DataFrame:
    """Cast the numeric text columns to double (``1,5`` is 1.5; blanks are NULL)."""
    numeric = profile_numeric_columns(df) if numeric is None else numeric
    casts = {
        c: F.translate(F.btrim(F.col(f"`{c}`"), F.lit(BLANKS)), ",", ".").try_cast("double")
        for c, is_num in numeric.items()
        if is_num and c in df.columns
    }
    return df.withColumns(casts) if casts else df


def import_csv(
    spark: SparkSession,
    path: str,
    table_path: str,
    date_cols: list[str],
    sep: str = ";",
    drop_blank_rows: bool = False,
) -> DataFrame:
    """The whole load of one export: read, check, clean, type and replace the table.

    Rows of only separators are kept unless ``drop_blank_rows`` is set.
    Returns the stored table.
    """
    from salonlens.sources.warehouse import replace_table

    raw = drop_filler_columns(read_export(spark, path, sep))
    if drop_blank_rows:
        raw = raw.where(reduce(or_, [F.btrim(F.col(f"`{c}`"), F.lit(BLANKS)) != "" for c in raw.columns]))
    import_summary(raw)
    dated = parse_date_columns(raw, date_cols)
    text_cols = [c for c in dated.columns if c not in date_cols]
    typed = coerce_numeric_columns(dated, profile_numeric_columns(dated.select(*[f"`{c}`" for c in text_cols])))
    replace_table(typed, table_path)
    return spark.read.parquet(table_path)
