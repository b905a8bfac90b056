"""Reconcile schema drift between tables with different columns and types."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DataType, StructType

from driftload.functions.expressions import true_condition_names, quoted
from driftload.functions.widening import (
    cast_lossless,
    widen,
    widen_fields,
    wider_schema,
    wider_type,
)

OnConflict = Literal["widen", "fail"]


def reconcile_schemas(
    left: DataFrame, right: DataFrame, on_conflict: OnConflict = "widen"
) -> tuple[DataFrame, DataFrame]:
    """Align both DataFrames to the union of their columns, sorted by name, with widened types.

    Column names match case-insensitively. Missing columns are filled with nulls. With ``"fail"``,
    a column with conflicting types raises an error instead of being widened.
    """
    if on_conflict == "fail":
        left_types = _column_types(left)
        right_types = _column_types(right)
        common_cols = sorted(left_types.keys() & right_types.keys())
        if conflicts := [
            name for name in common_cols if left_types[name] != right_types[name]
        ]:
            raise TypeError(f"Columns differ in type: {', '.join(conflicts)}")
    schema = wider_schema(left.schema, right.schema)
    return _conform_to_schema(left, schema), _conform_to_schema(right, schema)


def union_widened(
    left: DataFrame, right: DataFrame, on_conflict: OnConflict = "widen"
) -> DataFrame:
    """Union two DataFrames after reconciling their schemas."""
    left, right = reconcile_schemas(left, right, on_conflict)
    return left.union(right)


def compare_columns(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Report each column's type and non-null count on both sides, along with its merged type."""
    merged_fields = {
        f.name.lower(): f for f in wider_schema(existing.schema, incoming.schema)
    }

    def profile_columns(df: DataFrame, prefix: str) -> DataFrame:
        column_stats = (
            struct(
                lit(merged_fields[field.name.lower()].name).alias("column_name"),
                lit(_type_name(merged_fields[field.name.lower()].dataType)).alias(
                    "merged_type"
                ),
                lit(_type_name(field.dataType)).alias(f"{prefix}_type"),
                count(quoted(field.name)).alias(f"{prefix}_values"),
            )
            for field in df.schema
        )
        return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))

    outcome = (
        when(isnull("file_type"), "only_in_table")
        .when(isnull("table_type"), "only_in_file")
        .when(col("table_type") != col("file_type"), "type_changed")
        .otherwise("both")
    )
    table_stats = profile_columns(existing, "table")
    file_stats = profile_columns(incoming, "file")
    return table_stats.join(file_stats, ["column_name", "merged_type"], "full").select(
        "column_name",
        outcome.alias("outcome"),
        "table_type",
        "file_type",
        "merged_type",
        "table_values",
        "file_values",
    )


def enforce_types(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Cast the columns named in ``target_schema`` to its types, without rounding or guessing.

    Values that cannot be cast losslessly become null. Two columns are added: ``bad_columns`` lists
    the columns whose cast failed, alphabetically, and ``original`` holds the unmodified input row.
    """
    target_types = {field.name.lower(): field.dataType for field in target_schema}
    cast_cols = {
        field.name: cast_lossless(
            quoted(field.name), field.dataType, target_types[field.name.lower()]
        )
        for field in df.schema
        if target_types.get(field.name.lower(), field.dataType) != field.dataType
    }
    cast_failures = {
        name: quoted(name).isNotNull() & cast_cols[name].isNull()
        for name in sorted(cast_cols)
    }
    return df.select(
        *(cast_cols.get(name, quoted(name)).alias(name) for name in df.columns),
        true_condition_names(cast_failures).alias("bad_columns"),
        struct("*").alias("original"),
    )


def coalesce_renamed_column(df: DataFrame, old_name: str, new_name: str) -> DataFrame:
    """If column ``old_name`` still exists, use it to fill nulls in ``new_name``, then drop it."""
    types = _column_types(df)
    if old_name.lower() not in types or old_name.lower() == new_name.lower():
        return df
    if new_name.lower() not in types:
        return df.withColumnRenamed(old_name, new_name)
    common_type = wider_type(types[new_name.lower()], types[old_name.lower()])
    values = (
        widen(quoted(name), types[name.lower()], common_type)
        for name in (new_name, old_name)
    )
    return df.withColumn(new_name, coalesce(*values)).drop(old_name)


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*widen_fields(quoted, df.schema, schema))


def _column_types(df: DataFrame) -> dict[str, DataType]:
    return {field.name.lower(): field.dataType for field in df.schema}


def _type_name(data_type: DataType) -> str:
    return data_type.simpleString().removesuffix("_ntz")
