"""Trace stored rows back to their schema versions and source files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, when

from driftload.functions.paths import file_name
from driftload.operators.ordered import first_after, order_rows, last_before
from driftload.operators.skew import join_lookup
from driftload.sources.scratch import stage
from driftload.sources.warehouse import Warehouse


def rows_per_schema_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each schema history entry's validity period and counts of stored rows loaded in it.

    History entries and distinct load timestamps are unioned into one timeline, and the history id
    is forward-filled. This turns a range join into an equi-join on the load timestamp.
    """
    warehouse = Warehouse(spark, data_dir)
    employees = warehouse.read("employees").select("load_timestamp", "id", "file_name")
    history_entries = warehouse.read("schema_history").selectExpr(
        "load_timestamp", "false AS is_load", "id AS history_id", "version"
    )
    loads = employees.selectExpr("load_timestamp", "true AS is_load").distinct()
    timeline = history_entries.unionByName(loads, allowMissingColumns=True)
    timeline = stage(
        order_rows(timeline, ["load_timestamp", "is_load", "history_id"])
        .add(
            in_force=last_before("history_id"),
            valid_to=first_after(F.expr("if(is_load, NULL, load_timestamp)")),
        )
        .rows
    )
    schema_by_load = timeline.where("is_load").selectExpr(
        "load_timestamp", "in_force AS history_id"
    )
    count_exprs = {
        "row_count": count("*"),
        "id_count": count_distinct("id"),
        "file_count": count_distinct("file_name"),
    }
    version_counts = (
        join_lookup(employees, schema_by_load, ["load_timestamp"])
        .groupBy("history_id")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    periods = timeline.where("NOT is_load").selectExpr(
        "history_id", "version", "load_timestamp AS valid_from", "valid_to"
    )
    return periods.join(version_counts, "history_id", "left").fillna(
        0, list(count_exprs)
    )


def lineage_archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the stored rows for each file name trace back to an intact archived file.

    The status is ``traceable``, ``not_archived``, ``damaged`` if all archived copies are empty, or
    ``superseded`` if no stored row references the file.
    """
    warehouse = Warehouse(spark, data_dir)
    stored = warehouse.read("employees").selectExpr("file_name", "true AS stored")
    archived = warehouse.read("archived_files").select(
        file_name("path").alias("file_name"), "size_bytes"
    )
    status = (
        when(count("stored") == 0, "superseded")
        .when(count("size_bytes") == 0, "not_archived")
        .when(F.max("size_bytes") <= 0, "damaged")
        .otherwise("traceable")
    )
    return (
        stored.unionByName(archived, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count("stored").alias("stored_rows"),
            count("size_bytes").alias("archived_copies"),
            status.alias("status"),
        )
    )
