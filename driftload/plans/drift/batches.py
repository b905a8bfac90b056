"""Load ``staged_employees`` into ``employees`` by widening or casting, and repair past drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, size
from pyspark.sql.types import StructType

from driftload.operators.reconcile import (
    compare_columns,
    enforce_types,
    coalesce_renamed_column,
    union_widened,
)
from driftload.operators.upsert import upsert
from driftload.sources.warehouse import Warehouse
from driftload.staff import EMPLOYEES_SCHEMA, KEY_COLUMNS


def reconcile_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column differences between table and batch, and how many values a merge affects."""
    warehouse = Warehouse(spark, data_dir)
    return compare_columns(
        warehouse.read("employees"), warehouse.read("staged_employees")
    )


def append_with_widening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored rows with the batch, widening column types to fit both."""
    warehouse = Warehouse(spark, data_dir)
    return union_widened(
        warehouse.read("employees"), warehouse.read("staged_employees")
    )


def merge_drifted_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the batch by id as a single delivery, adding columns and widening types as needed."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    table = warehouse.working_copy("employees")
    table.replace(upsert(table.read(), warehouse.read("staged_employees"), KEY_COLUMNS))
    return table.read()


def enforce_stored_types(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: str = EMPLOYEES_SCHEMA,
) -> DataFrame:
    """Cast the batch to the table's ``schema`` instead of widening the table.

    Writes valid rows to ``accepted_rows`` and invalid rows, unchanged, to ``rejected_rows``.
    Returns the drift-prone columns of all rows, with null where a cast failed.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    converted = enforce_types(
        warehouse.read("staged_employees"), StructType.fromDDL(schema)
    )
    is_valid = size("bad_columns") == 0
    warehouse.output("accepted_rows").replace(
        converted.where(is_valid).drop("bad_columns", "original")
    )
    warehouse.output("rejected_rows").replace(
        converted.where(~is_valid).select("original.*", "bad_columns")
    )
    return converted.select(
        "id",
        "type",
        "value",
        "teamsize",
        "isdeleted",
        "satisfactionscore",
        "zip",
        array_join("bad_columns", ",").alias("bad_columns"),
    )


def merge_misspelt_column(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    old: str = "satisfactionscoe",
    new: str = "satisfactionscore",
) -> DataFrame:
    """Backfill nulls in ``new`` from the misspelled column ``old``, then drop ``old``."""
    table = Warehouse(spark, data_dir, output_dir).working_copy("employees")
    stored = table.read()
    repaired = coalesce_renamed_column(stored, old, new)
    if repaired.columns != stored.columns:
        table.replace(repaired)
    return table.read()
