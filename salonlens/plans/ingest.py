"""Import and append jobs for the raw CSV exports.

``load_exports`` reloads each kind's input table from its export files;
``append_exports`` appends accepted files to the existing tables;
``export_quarantine`` loads only faultless lines and sets the others aside.  The
lines are parsed once and stored by kind, and each kind's table is then made
from its own part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salonlens.operators import ingest
from salonlens.sources import exports as ex
from salonlens.sources import read_table
from salonlens.sources.tables import INPUT_SCHEMAS, new_work_dir, storage_root
from salonlens.sources.warehouse import append_rows, read_stored, replace_table, table_exists


def parse_once(spark: SparkSession, lines: DataFrame | ex.Parsed) -> ex.Parsed:
    """Headers and data lines, parsed and stored, so that later steps only read them."""
    if isinstance(lines, ex.Parsed):
        return lines
    folder = new_work_dir(spark, "parsed-exports")
    parsed = ex.parse(lines)
    parsed.heads.write.parquet(f"{folder}/heads")
    heads = spark.read.schema(parsed.heads.schema).parquet(f"{folder}/heads")
    data = ex.data_lines(lines, heads)
    data.write.partitionBy("kind").parquet(f"{folder}/lines")
    return ex.Parsed(heads, spark.read.schema(data.schema).parquet(f"{folder}/lines"))


def load_exports(spark: SparkSession, lines: DataFrame | ex.Parsed, warehouse: str) -> list[str]:
    """Replace each kind's table with the rows of all its loaded files.

    A kind whose files hold no data line is refused: its old table survives
    (a first load creates it empty, so later jobs can read it).  Returns the kinds reloaded.
    """
    lines = parse_once(spark, lines)
    # One row per kind: the set of kinds is fixed and small.
    with_rows = {r.kind for r in lines.data.select("kind").distinct().collect()}
    reloaded = []
    for kind in ex.EXPORT_KINDS:
        path = f"{warehouse}/{kind}"
        if kind in with_rows:
            replace_table(ex.typed_rows(lines.data, kind), path)
            reloaded.append(kind)
        elif not table_exists(spark, path):
            replace_table(spark.createDataFrame([], INPUT_SCHEMAS[kind]), path)
    return reloaded


def import_exports(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load every export into its kind's table; report per file what was loaded."""
    lines = parse_once(spark, read_table(spark, data_dir, "export_lines"))
    warehouse = warehouse or new_work_dir(spark, "import_exports")
    load_exports(spark, lines, warehouse)
    return ingest.import_report(lines)


def stage_inputs(spark: SparkSession, data_dir: str, warehouse: str, names=None) -> None:
    """Copy the current input tables of a data folder into a warehouse."""
    for name in names or ex.EXPORT_KINDS:
        replace_table(read_table(spark, data_dir, name), f"{warehouse}/{name}")


def kept_decisions(spark: SparkSession, lines: DataFrame | ex.Parsed) -> DataFrame:
    """Which files are accepted, computed once and checkpointed, so that all later steps agree."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(storage_root(spark))
    return ingest.append_decisions(lines).checkpoint()


def accepted_rows(lines: ex.Parsed, decisions: DataFrame, kind: str) -> DataFrame:
    """The typed rows of one kind's accepted files."""
    accepted = decisions.where("accepted").select("file_name")
    return ex.typed_rows(lines.data.where(F.col("kind") == kind).join(accepted, "file_name", "left_semi"), kind)


def append_files(
    spark: SparkSession, lines: DataFrame | ex.Parsed, warehouse: str, decisions: DataFrame | None = None
) -> DataFrame:
    """Append every accepted file to its kind's table; returns the per-file decisions."""
    lines = parse_once(spark, lines)
    decisions = kept_decisions(spark, lines) if decisions is None else decisions
    for kind in ex.EXPORT_KINDS:
        target = f"{warehouse}/{kind}"
        if not table_exists(spark, target):
            replace_table(spark.createDataFrame([], INPUT_SCHEMAS[kind]), target)
        append_rows(accepted_rows(lines, decisions, kind), target)
    return decisions


def append_exports(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Append each export file to its kind's existing table, refusing mismatched files.

    Without a warehouse, a fresh one is made holding the data folder's
    current input tables, and the files are appended to those.
    """
    if warehouse is None:
        warehouse = new_work_dir(spark, "append_exports")
        stage_inputs(spark, data_dir, warehouse)
    lines = read_table(spark, data_dir, "export_lines")
    return append_files(spark, lines, warehouse)


def date_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.date_parse_audit(read_table(spark, data_dir, "export_lines"))


def numeric_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.numeric_column_profile(read_table(spark, data_dir, "export_lines"))


def load_strictly(spark: SparkSession, lines: DataFrame, warehouse: str) -> DataFrame:
    """Replace each kind's table with its faultless lines and store the others in ``quarantine``.

    The lines are checked once and stored by kind and verdict, so each is either loaded or set
    aside.  ``quarantine`` keeps every faulty line as it came, with its faults.  Digits behind
    the point of a whole-number column are dropped.  Returns one row per fault.
    """
    folder = new_work_dir(spark, "checked-exports")
    checked = ingest.strict_lines(lines).withColumn("faulty", F.size("faults") > 0)
    checked.write.partitionBy("kind", "faulty").parquet(folder)
    checked = spark.read.schema(checked.schema).parquet(folder)
    replace_table(checked.where("faulty").select("file_name", "line_no", "line", "faults"), f"{warehouse}/quarantine")
    for kind in ex.EXPORT_KINDS:
        replace_table(ex.typed_rows(checked.where(~F.col("faulty")), kind, whole=True), f"{warehouse}/{kind}")
    faults = read_stored(spark, f"{warehouse}/quarantine")
    return faults.select("file_name", "line_no", F.inline("faults"))


def export_quarantine(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load only the faultless lines of all exports; report what is wrong with the others, cell by cell."""
    return load_strictly(spark, read_table(spark, data_dir, "export_lines"), warehouse or new_work_dir(spark, "strict-import"))
