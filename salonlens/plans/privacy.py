"""Erasing members who have been inactive for so long that their data may no longer be kept."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salonlens.operators.members import DEFAULT_AS_OF, customer_360
from salonlens.plans.ingest import stage_inputs
from salonlens.sources import exports as ex
from salonlens.sources.tables import INPUT_SCHEMAS, new_work_dir
from salonlens.sources.warehouse import hadoop_fs, read_stored, replace_table

#: The column that holds a member's number.  Members come last: as long as they are stored, a run that
#: was stopped can be repeated and finds the same members again.
NUMBERS = {"export_lines": None, "deal_uses": "customer_id", "appointments": "customer_id", "receipts": "id", "segments": "id", "members": "customer_id"}
# Rows that are about the member alone go; others stay, without the number.
_DELETED = ["segments", "members"]


def inactive_members(members: DataFrame, deal_uses: DataFrame, appointments: DataFrame, as_of=DEFAULT_AS_OF, months: int = 24) -> DataFrame:
    """``number`` of every member without a signup, purchase, deal use or booking in the last ``months``."""
    dates = members.select("customer_id", F.greatest("signup_date", "last_purchase").alias("date"))
    people = dates.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.max("date").alias("date"))
    used = deal_uses.select("customer_id", "date").unionByName(appointments.select("customer_id", "date"))
    recent = F.col("date") >= F.add_months(F.lit(as_of).cast("date"), -months)
    idle = people.where(~F.coalesce(recent, F.lit(False)))
    return idle.join(used.where(recent), "customer_id", "left_anti").select(F.col("customer_id").alias("number"))


def _marked(name: str, rows: DataFrame, erased: DataFrame) -> DataFrame:
    """The rows with ``number``, whether it is ``erased``, and whether such a row is ``deleted``."""
    if name == "export_lines":
        rows = rows.join(ex.headers(rows).select("file_name", "kind", "sep", "columns"), "file_name", "left")
        fields = rows.withColumn("fields", ex.split_fields(ex.clean_line(F.col("line")), F.col("sep")))
        number = ex.typed_value(ex.cell("customer_id"), INPUT_SCHEMAS["members"]["customer_id"])
        rows = fields.withColumn("number", F.when(F.col("line_no") > 1, number))
        deleted = F.col("kind") == "members"
    else:
        rows = rows.withColumn("number", F.col(NUMBERS[name]))
        deleted = F.lit(name in _DELETED)
    found = rows.join(erased.withColumn("erased", F.lit(True)), "number", "left")
    return found.withColumn("erased", F.coalesce("erased", F.lit(False))).withColumn("deleted", F.col("erased") & deleted)


def without_numbers(name: str, rows: DataFrame, erased: DataFrame) -> DataFrame:
    """A table without the erased members: their own rows are gone, all others lose the number only."""
    column = NUMBERS[name] or "line"
    empty = ex.without_cell(F.col("line"), "customer_id") if name == "export_lines" else F.lit(None)
    kept = _marked(name, rows, erased).where("not deleted")
    return kept.withColumn(column, F.when(F.col("erased"), empty).otherwise(F.col(column))).select(*rows.columns)


def erase(spark: SparkSession, warehouse: str, as_of=DEFAULT_AS_OF, months: int = 24) -> DataFrame:
    """Erase inactive members from all tables of a warehouse and rebuild ``customer_360`` without them.

    Every table is written whole before it takes the old one's place, and members go last, so a run
    that was stopped is completed by the next.  At the end all tables are searched for erased numbers.
    Per table: its rows before, how many were deleted, and how many lost their number.

    Replaced versions stay beside the tables as ``<table>.replaced-<run>``.  They still hold the
    numbers until whoever runs the warehouse removes them.
    """
    def table(name: str) -> DataFrame:
        return read_stored(spark, f"{warehouse}/{name}")

    folder = new_work_dir(spark, "erased-members")
    try:
        # Fixed before any table changes.
        inactive_members(table("members"), table("deal_uses"), table("appointments"), as_of, months).write.parquet(folder)
        erased = spark.read.schema("number long").parquet(folder)
        report = []
        for name in NUMBERS:
            marks = _marked(name, table(name), erased)
            counts = marks.agg(F.count(F.lit(1)), F.count_if("deleted"), F.count_if(F.col("erased") & ~F.col("deleted"))).first()
            report.append((name, *counts))
            if name == "members":
                left = without_numbers(name, table(name), erased)
                replace_table(customer_360(left, table("deal_uses")), f"{warehouse}/customer_360")
            if counts[1] or counts[2]:
                replace_table(without_numbers(name, table(name), erased), f"{warehouse}/{name}")
        still = [_marked(name, table(name), erased).where("erased").select(F.lit(name).alias("name")) for name in NUMBERS]
        still.append(table("customer_360").join(erased, F.col("customer_id") == F.col("number")).select(F.lit("customer_360").alias("name")))
        found = [r.name for r in reduce(DataFrame.unionByName, still).distinct().collect()]
        if found:
            raise RuntimeError(f"tables still hold numbers of erased members: {sorted(found)}")
    finally:
        # The list of numbers, made by this run, must not outlive it.
        fs, path = hadoop_fs(spark, folder)
        fs.delete(path, True)
    return spark.createDataFrame(report, "table_name string, rows long, deleted long, anonymised long")


def erase_inactive_members(spark: SparkSession, data_dir: str, warehouse: str | None = None, as_of=DEFAULT_AS_OF, months: int = 24) -> DataFrame:
    """Erase inactive members from a warehouse; without one, from a fresh copy of the data folder's tables."""
    if warehouse is None:
        warehouse = new_work_dir(spark, "erase-members")
        stage_inputs(spark, data_dir, warehouse, NUMBERS)
    return erase(spark, warehouse, as_of, months)
