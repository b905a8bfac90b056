"""Flatten raw JSON files of any schema into tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from driftload.functions.variants import NUMBER_KINDS, number_value, text_value
from driftload.ingest.batch import FileBatch
from driftload.ingest.feed import STAFF
from driftload.operators.documents import explode_json_records
from driftload.operators.json_walk import POINTER, explode_json_values
from driftload.operators.schemas import inspect_files
from driftload.plans.calendar import RUN_TIME
from driftload.sources.scratch import workspace
from driftload.sources.warehouse import Warehouse
from driftload.staff import FILE_SUFFIX


def flatten_any_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per scalar, null or empty container in valid files, with its JSON Pointer.

    The output has the same six columns even if source fields are added or renamed.
    """
    records = explode_json_records(Warehouse(spark, data_dir).landed_files(FILE_SUFFIX))
    value, kind = col("value"), col("kind")
    return explode_json_values(records, POINTER).select(
        "path",
        "record_no",
        "pointer",
        when(kind.isin(*NUMBER_KINDS), "number").otherwise(kind).alias("kind"),
        text_value(value, kind).alias("text_value"),
        number_value(value, kind).alias("number_value"),
    )


def rebuild_full_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Rebuild ``employees`` from the retained files as a regular load would, and return all rows.

    The table has a column for every field seen in any valid file, even if only in superseded rows.
    In addition to the regular columns, each field inside a more deeply nested array gets a typed
    array column. No files are moved, so this job can be used to recover a lost table.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    with workspace(spark):
        files = warehouse.landed_files(FILE_SUFFIX)
        batch = FileBatch(inspect_files(files, keep_records=True), STAFF)
        return warehouse.publish("employees", batch.new_rows(run_time, nested=True))
