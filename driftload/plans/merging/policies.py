"""Alternative merge policies, each addressing one limitation of the persist job.

Each overwrites the whole ``employees`` table and returns the main columns of the written table.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from driftload.functions.paths import file_date
from driftload.operators.reconcile import union_widened
from driftload.operators.upsert import LatestDeliveries, patch, upsert
from driftload.plans.calendar import RUN_TIME
from driftload.plans.merging.persist import apply_deliveries
from driftload.sources.scratch import workspace
from driftload.sources.warehouse import Warehouse
from driftload.staff import (
    DELIVERY_COLUMNS,
    KEY_COLUMNS,
    RECORD_ORDER,
    to_stored_rows,
    has_pay_lines,
)

MAIN_COLUMNS = (
    "id",
    "name",
    "position",
    "isdeleted",
    "type",
    "currency",
    "value",
    "file_name",
)

_PATCHED_FIELDS = (
    "name",
    "email",
    "phone",
    "attributes.position",
    "attributes.satisfactionscore",
    "attributes.teamsize",
    "address.city",
)


def upsert_without_row_loss(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert by id, keeping all rows with a null id and all records without pay lines."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    table = warehouse.working_copy("employees")
    records = warehouse.read("employee_records")
    with workspace(spark):
        merged = apply_deliveries(
            table.read(),
            records,
            run_time,
            unkeyed="keep",
            keep_empty=True,
            staged=True,
        )
        table.replace(merged)
    return table.read().select(*MAIN_COLUMNS)


def upsert_by_file_date(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert in order of the date in the file name, so late files cannot overwrite newer rows.

    Ties are broken by later arrival or load time, then greater file name, then delivered rows over
    stored rows.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    table = warehouse.working_copy("employees")

    def build_rank(timestamp_column: str, is_delivered: bool) -> Column:
        return struct(
            file_date("file_name").alias("file_date"),
            col(timestamp_column).alias("time"),
            "file_name",
            lit(is_delivered).alias("delivered"),
        )

    stored = table.read().withColumn("rank", build_rank("load_timestamp", False))
    records = warehouse.read("employee_records").where(has_pay_lines())
    records = records.withColumn("rank", build_rank("arrived_at", True))
    table.replace(_select_top_ranked(stored, records, run_time))
    return table.read().select(*MAIN_COLUMNS, file_date("file_name").alias("file_date"))


def upsert_apply_deletes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert by id and remove employees whose latest record is flagged as deleted.

    A delete applies even without pay lines and takes precedence over the id's other records in the
    same delivery. A later delivery reinserts the employee.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    table = warehouse.working_copy("employees")
    is_deleted = expr("isdeleted IS TRUE")
    records = warehouse.read("employee_records").where(has_pay_lines() | is_deleted)
    records = records.withColumn("rank", struct(*DELIVERY_COLUMNS, is_deleted))
    # Stored rows have no delivery, so give them null delivery columns, which rank lowest.
    null_delivery = (
        lit(None).cast(records.schema[c].dataType).alias(c) for c in DELIVERY_COLUMNS
    )
    stored = table.read().withColumn("rank", struct(*null_delivery, is_deleted))
    table.replace(_select_top_ranked(stored, records, run_time).where(~is_deleted))
    return table.read().select(*MAIN_COLUMNS)


def upsert_patch_fields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply partial updates to employees, preserving stored values for fields a file omits."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    table = warehouse.working_copy("employees")
    updates = warehouse.read("employee_records").select(
        *KEY_COLUMNS, *_PATCHED_FIELDS, *RECORD_ORDER
    )
    with workspace(spark):
        table.replace(patch(table.read(), updates, KEY_COLUMNS, RECORD_ORDER))
    return table.read().select(
        *updates.drop(*RECORD_ORDER).columns, "type", "currency", "value"
    )


def upsert_composite_key(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key: Sequence[str] = ("id", "type"),
) -> DataFrame:
    """Upsert the staged batch by employee id and pay type, leaving other pay lines unchanged."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    table = warehouse.working_copy("employees")
    table.replace(
        upsert(table.read(), warehouse.read("staged_employees"), key, unkeyed="keep")
    )
    return table.read().select(
        "id", "type", "name", "currency", "value", "file_name", "load_timestamp"
    )


def _select_top_ranked(
    stored: DataFrame, records: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the stored rows or flattened records with the highest ``rank`` for each id."""
    candidates = stored.select(*KEY_COLUMNS, "rank").union(
        records.select(*KEY_COLUMNS, "rank")
    )
    latest = LatestDeliveries(candidates, KEY_COLUMNS, ["rank"], unkeyed="drop")
    new_rows = to_stored_rows(latest.winning(records).drop("rank"), run_time)
    return union_widened(latest.winning(stored).drop("rank"), new_rows)
