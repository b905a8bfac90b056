"""Schema history, drift reports and compatibility checks for landed files."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    count,
    expr,
    inline,
    lit,
    size,
    struct,
    when,
)

from driftload.functions.paths import folder
from driftload.functions.schema_forms import field_name, leaves_of_text
from driftload.operators.documents import FILE_ORDER
from driftload.operators.history import last_entry, new_history_rows
from driftload.operators.ordered import OrderedRows, order_rows, last_before, sum_before
from driftload.operators.schemas import FileSchemas
from driftload.operators.shapes import diff_leaves
from driftload.operators.skew import join_lookup
from driftload.plans.calendar import RUN_TIME
from driftload.plans.schemas.inference import landed_schemas
from driftload.sources.scratch import stage, workspace
from driftload.sources.warehouse import Warehouse


def record_schema_versions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Append to ``schema_history`` each landed file whose version differs from the last recorded.

    Creates the table if it does not exist. Returns the full history, read back after the write.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    history_table = warehouse.working_copy("schema_history")
    with workspace(spark):
        schemas = landed_schemas(warehouse)
        history_table.append(
            new_history_rows(history_table.read_if_exists(), schemas, run_time)
        )
    return history_table.read()


def schema_history_per_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each landing folder's runs of consecutive files with the same schema fingerprint.

    A global history records a change whenever two producers alternate; this one does so only when
    a producer's own schema changes. The result is written to ``folder_schema_history``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    with workspace(spark):
        return warehouse.publish(
            "folder_schema_history", compute_schema_runs(landed_schemas(warehouse))
        )


def compute_schema_runs(schemas: FileSchemas) -> DataFrame:
    """Number each folder's same-fingerprint runs and return their first path and file count."""
    is_run_start = expr("int(NOT fingerprint <=> previous)")
    return (
        _order_within_folder(schemas.with_descriptions("fingerprint"))
        .add(previous=last_before("fingerprint"))
        .add(runs_before=sum_before(is_run_start))
        .rows.withColumn("version_no", col("runs_before") + is_run_start)
        .groupBy("folder", "version_no", "fingerprint")
        .agg(
            F.min(struct(*FILE_ORDER))["path"].alias("first_path"),
            count("*").alias("file_count"),
        )
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added fields, removed fields and type changes between a folder's consecutive files."""
    schemas = landed_schemas(Warehouse(spark, data_dir))
    transitions_df = (
        _order_within_folder(schemas.files)
        .add(previous_path=last_before("path"), previous_shape=last_before("shape_id"))
        .rows.where("shape_id != previous_shape")
    )
    leaves_df = schemas.shapes.select("shape_id", "leaves")
    transitions_df = join_lookup(
        transitions_df, leaves_df.toDF("previous_shape", "old"), ["previous_shape"]
    )
    return (
        join_lookup(transitions_df, leaves_df.toDF("shape_id", "new"), ["shape_id"])
        .select("path", "previous_path", inline(diff_leaves(col("old"), col("new"))))
        .select("path", "field", "previous_path", "change", "old_type", "new_type")
    )


def column_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last file containing each field, along with its observed types."""
    return (
        landed_schemas(Warehouse(spark, data_dir))
        .leaves("file_count", "first", "last")
        .groupBy("field")
        .agg(
            F.sum("file_count").alias("file_count"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            collect_set("field_type").alias("types"),
        )
        .selectExpr(
            "field",
            "file_count",
            "first.path AS first_path",
            "first.modified_at AS first_seen",
            "last.path AS last_path",
            "last.modified_at AS last_seen",
            "array_join(sort_array(types), ',') AS types",
        )
    )


def check_schema_compatibility(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify files as ``same``, ``compatible`` or ``breaking`` against the last recorded schema.

    A missing ``id``, or any type change other than between bigint and double, is breaking. The
    violations are written to ``breaking_fields``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    baseline = _baseline_leaves(
        warehouse.working_copy("schema_history").read_if_exists()
    )
    breaking_types_sql = """filter(changes, c -> c.change = 'type_changed'
        AND NOT (c.old_type IN ('bigint', 'double') AND c.new_type IN ('bigint', 'double')))"""
    missing_key_sql = """if(array_contains(leaves.field, 'id'), array(), array(struct(
        'id' AS field, 'missing_key' AS change,
        string(NULL) AS old_type, string(NULL) AS new_type)))"""
    schemas = landed_schemas(warehouse)
    schema_diffs_df = stage(
        schemas.shapes.withColumn(
            "changes", diff_leaves(baseline, col("leaves"))
        ).selectExpr(
            "shape_id",
            "bigint(size(filter(changes, c -> c.change = 'added'))) AS added",
            "bigint(size(filter(changes, c -> c.change = 'removed'))) AS removed",
            "bigint(size(filter(changes, c -> c.change = 'type_changed'))) AS retyped",
            f"{breaking_types_sql} || {missing_key_sql} AS offences",
        )
    )
    violations_df = schemas.per_file(
        schema_diffs_df.select("shape_id", inline("offences"))
    )
    warehouse.output("breaking_fields").replace(violations_df)
    compatibility = (
        when(size("offences") > 0, "breaking")
        .when(expr("added + removed + retyped = 0"), "same")
        .otherwise("compatible")
    )
    return schemas.per_file(schema_diffs_df).select(
        "path", "added", "removed", "retyped", compatibility.alias("verdict")
    )


def _order_within_folder(files_df: DataFrame) -> OrderedRows:
    """Order files by arrival within each folder."""
    return order_rows(
        files_df.withColumn("folder", folder("path")), FILE_ORDER, within=["folder"]
    )


def _baseline_leaves(history_df: DataFrame | None) -> Column:
    """Return the last recorded schema's leaf fields as a literal, empty if missing or invalid."""
    latest_entry = last_entry(history_df)
    try:
        leaves = leaves_of_text(latest_entry["schema"]) if latest_entry else []
    except ValueError:
        leaves = []
    field_types = dict(
        sorted((field_name(path), type_name) for path, type_name in leaves)
    )
    pairs = arrays_zip(lit(list(field_types)), lit(list(field_types.values())))
    return pairs.cast("array<struct<field: string, field_type: string>>")
