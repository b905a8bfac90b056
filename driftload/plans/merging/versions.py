"""Retain and restore the historical versions that a merge overwrites."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from driftload.functions.times import timestamp_literal
from driftload.operators.flatten import flatten
from driftload.operators.ordered import (
    count_before,
    first_after,
    order_rows,
    last_before,
)
from driftload.operators.skew import join_lookup
from driftload.plans.calendar import QUARTER_CLOSE, RETENTION_HORIZON, RUN_TIME
from driftload.plans.merging.persist import apply_deliveries
from driftload.plans.merging.policies import MAIN_COLUMNS
from driftload.sources.delivery_store import DeliveryStore
from driftload.sources.scratch import stage, workspace
from driftload.sources.warehouse import Warehouse
from driftload.staff import (
    DELIVERY_COLUMNS,
    KEY_COLUMNS,
    has_pay_lines,
    first_pay_line,
    pay_line_count,
)


def append_only_latest_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the deliveries to the append-only ``delivered_rows`` and return each id's current rows."""
    return (
        _populate_delivery_store(spark, data_dir, output_dir)
        .current()
        .select(
            "record_id",
            "element_no",
            "id",
            "name",
            "position",
            "type",
            "currency",
            "value",
            "file_name",
            "arrived_at",
            "version_count",
        )
    )


def compact_superseded_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: datetime = RETENTION_HORIZON,
) -> DataFrame:
    """Remove rows superseded before ``horizon`` from ``delivered_rows`` and return daily counts."""
    store = _populate_delivery_store(spark, data_dir, output_dir)
    counts_before = stage(
        store.rows().groupBy("arrival_date").agg(count("*").alias("rows_before"))
    )
    store.compact(horizon)
    counts_after = store.rows().groupBy("arrival_date").count()
    return counts_before.join(counts_after, "arrival_date", "left").selectExpr(
        "arrival_date",
        "rows_before",
        "rows_before - nvl(count, 0) AS rows_removed",
        "nvl(count, 0) AS rows_after",
    )


def snapshot_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = QUARTER_CLOSE
) -> DataFrame:
    """Return a point-in-time snapshot of the table; ``since`` is when each row took effect."""
    warehouse = Warehouse(spark, data_dir)
    stored = warehouse.read("employees").withColumn("since", col("load_timestamp"))
    records = warehouse.read("employee_records").withColumn("since", col("arrived_at"))
    records_as_of = records.where(col("arrived_at") <= timestamp_literal(as_of))
    return apply_deliveries(stored, records_as_of, as_of).select(*MAIN_COLUMNS, "since")


def roll_back_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rollback_condition: str = "attributes.satisfactionscoe IS NOT NULL",
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Rebuild ``employees``, excluding deliveries with any record matching ``rollback_condition``.

    Returns the ids whose current rows came from those deliveries, and the version each reverts to.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    stored = warehouse.read("employees")
    records = warehouse.read("employee_records")
    rolled_back = stage(
        records.where(rollback_condition)
        .selectExpr(*DELIVERY_COLUMNS, "true AS withdrawn")
        .distinct()
    )
    valid_records = join_lookup(records, rolled_back, DELIVERY_COLUMNS, "left_anti")
    warehouse.output("employees").replace(
        apply_deliveries(stored, valid_records, run_time)
    )

    versions = (
        records.where(has_pay_lines() & isnotnull("id"))
        .groupBy("id", *DELIVERY_COLUMNS)
        .agg(F.sum(pay_line_count()).alias("rows"))
    )
    version = struct(*DELIVERY_COLUMNS, "rows", "withdrawn")
    affected_ids = (
        join_lookup(versions, rolled_back, DELIVERY_COLUMNS, "left")
        .groupBy("id")
        .agg(
            F.max(version).alias("last"),
            F.max(when(isnull("withdrawn"), version)).alias("sound"),
        )
        .where("last.withdrawn")
    )
    stored_summary = stored.groupBy("id").agg(
        F.max("file_name").alias("stored_file"), count("*").alias("stored_rows")
    )
    action = (
        when(isnotnull("sound"), "from_delivery")
        .when(isnotnull("stored_rows"), "from_table")
        .otherwise("removed")
    )
    return affected_ids.join(stored_summary, "id", "left").select(
        "id",
        col("last.file_name").alias("withdrawn_file"),
        action.alias("action"),
        coalesce("sound.file_name", "stored_file").alias("restored_file"),
        coalesce("sound.rows", "stored_rows", lit(0)).alias("restored_rows"),
    )


def employee_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each employee's SCD Type 2 history, with validity periods, to ``employee_versions``.

    A version ends when name, position, deletion flag or base pay changes. Among records with the
    same arrival time, the last one read is used.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    with workspace(spark):
        versions = build_person_versions(warehouse.read("employee_records"))
        return warehouse.publish("employee_versions", versions)


def build_person_versions(records: DataFrame) -> DataFrame:
    """Build numbered versions per id, each valid from its first record until the next version."""
    tracked_fields = struct(
        "name",
        "attributes.position",
        "isdeleted",
        first_pay_line("Base")["value"].alias("base_pay"),
    )
    snapshots = (
        records.where("id IS NOT NULL")
        .groupBy("id", "arrived_at")
        .agg(max_by(tracked_fields, struct("file_name", "record_id")).alias("facts"))
    )
    return (
        order_rows(snapshots, ["arrived_at"], within=["id"])
        .add(previous=last_before("facts"))
        .where(expr("NOT facts <=> previous"))
        .add(earlier=count_before(), valid_to=first_after("arrived_at"))
        .rows.selectExpr(
            "id",
            "earlier + 1 AS version_no",
            "facts.*",
            "arrived_at AS valid_from",
            "valid_to",
        )
    )


def _populate_delivery_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DeliveryStore:
    warehouse = Warehouse(spark, data_dir, output_dir)
    store = DeliveryStore(
        spark, warehouse.output_path("delivered_rows"), KEY_COLUMNS, DELIVERY_COLUMNS
    )
    store.add(
        flatten(
            warehouse.read("employee_records"), positions={"salaryvalues": "element_no"}
        )
    )
    return store
