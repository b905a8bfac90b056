"""Dry-run reports on how incoming data would change the stored table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    floor,
    greatest,
    lit,
    log2,
    regexp_replace,
    translate,
    try_divide,
    when,
)
from pyspark.sql.types import BooleanType, DataType, NumericType

from driftload.functions.expressions import finite_or_null, quoted
from driftload.ingest.columns import ColumnPlan
from driftload.ingest.feed import STAFF
from driftload.ingest.fields import fields_of, needs_records
from driftload.operators.schemas import FileSchemas, inspect_files
from driftload.operators.skew import join_lookup
from driftload.sources.scratch import stage, workspace
from driftload.sources.warehouse import Warehouse
from driftload.staff import FILE_SUFFIX, LINEAGE_COLUMNS

_CHANGE_SCHEMA = """column_name string, change string, stored_type string, new_type string,
    field string, first_path string"""

# Buckets below this frequency on both sides are pooled so that noise is not reported as drift.
_RARE_SHARE = 0.01


def preview_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that loading the landed files would ``add`` to ``employees`` or ``widen``.

    Each row includes the field and the first file that cause the change. Widening is irreversible,
    so use this report to reject files before loading.
    """
    warehouse = Warehouse(spark, data_dir)
    stored = warehouse.read("employees")
    with workspace(spark):
        inspected = inspect_files(warehouse.landed_files(FILE_SUFFIX), needs_records())
        fields, _ = fields_of(inspected, FileSchemas(inspected))

    stored_types = {name.lower(): type_name for name, type_name in stored.dtypes}
    changes = []
    for name, column in ColumnPlan(STAFF, fields, stored=stored).columns.items():
        old_type = stored_types.get(name)
        new_type = column.data_type.simpleString()
        field = column.typed_by
        if old_type != new_type:
            change = "add" if old_type is None else "widen"
            changes.append(
                (
                    name,
                    change,
                    old_type,
                    new_type,
                    ".".join(field.keys),
                    field.first_path,
                )
            )
    return spark.createDataFrame(changes, _CHANGE_SCHEMA).coalesce(1)


def value_drift_report(
    spark: SparkSession, data_dir: str, threshold: float = 0.1
) -> DataFrame:
    """Report per-column distribution drift between ``staged_employees`` and the stored table.

    This catches what schema checks miss, such as changed units, lost leading zeros or newly empty
    fields. A column has ``drifted`` if its ``distance`` or null rate increase exceeds the threshold.
    """
    warehouse = Warehouse(spark, data_dir)
    stored = warehouse.read("employees").drop(*LINEAGE_COLUMNS)
    metrics = compare_value_distributions(stored, warehouse.read("staged_employees"))
    drift_score = expr("greatest(distance, incoming_nulls - stored_nulls, 0)")
    return metrics.withColumn("drifted", drift_score > threshold)


def compare_value_distributions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return both null rates, the ``distance`` and the ``most_grown`` bucket per common column.

    Numbers are bucketed by sign and power of two, and strings by their pattern of letters, digits
    and symbols. ``distance`` is the total variation distance: the fraction of values that must
    change bucket for the distributions to match. It is null if either side has no values.
    """
    common_fields = [field for field in stored.schema if field.name in incoming.columns]

    def bucketize(df: DataFrame, is_new: bool) -> DataFrame:
        columns = (
            _value_bucket(quoted(field.name), field.dataType).alias(field.name)
            for field in common_fields
        )
        unpivoted = df.select(*columns).unpivot([], None, "column_name", "form")
        return unpivoted.withColumn("is_new", lit(is_new))

    counts = stage(
        bucketize(stored, False)
        .union(bucketize(incoming, True))
        .groupBy("column_name", "form")
        .agg(expr("count_if(NOT is_new) AS old"), expr("count_if(is_new) AS new"))
    )
    totals = counts.groupBy("column_name").agg(
        expr("try_divide(sum(if(form IS NULL, old, 0)), sum(old)) AS stored_nulls"),
        expr("try_divide(sum(if(form IS NULL, new, 0)), sum(new)) AS incoming_nulls"),
        expr("sum(old) FILTER (WHERE form IS NOT NULL) AS old_values"),
        expr("sum(new) FILTER (WHERE form IS NOT NULL) AS new_values"),
    )
    old_freq = try_divide("old", "old_values")
    new_freq = try_divide("new", "new_values")
    bucket = when(greatest(old_freq, new_freq) >= _RARE_SHARE, col("form")).otherwise(
        "(rare)"
    )
    distances = (
        join_lookup(counts.where("form IS NOT NULL"), totals, ["column_name"])
        .groupBy("column_name", bucket.alias("form"))
        .agg(F.round(F.sum(new_freq - old_freq), 9).alias("growth"))
        .groupBy("column_name")
        .agg(
            expr("round(sum(abs(growth)) / 2, 6) AS distance"),
            expr(
                "max_by(form, if(growth > 0, struct(growth, form), NULL)) AS most_grown"
            ),
        )
    )
    column_names = lit([field.name for field in common_fields])
    return (
        stored.sparkSession.tvf.explode(column_names)
        .toDF("column_name")
        .join(totals.drop("old_values", "new_values"), "column_name", "left")
        .join(distances, "column_name", "left")
    )


def _value_bucket(value: Column, stored_type: DataType) -> Column:
    text = value.cast("string")
    if isinstance(stored_type, BooleanType):
        return text
    if not isinstance(stored_type, NumericType):
        return translate(regexp_replace(text, r"\p{L}+", "a"), "012345678", "9" * 9)
    number = finite_or_null(value.try_cast("double"))
    # Add an epsilon: floating-point error can make log2 of an exact power of two slightly too low.
    exponent = floor(log2(F.abs(number)) + 1e-9)
    return (
        when(number == 0, "0")
        .when(
            number.isNotNull(),
            concat(when(number < 0, "-2^").otherwise("2^"), exponent),
        )
        .when(value.isNotNull(), "(no number)")
    )
