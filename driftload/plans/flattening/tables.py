"""Normalize records into parent and child tables, or export flat rows as nested JSON."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    isnotnull,
    sort_array,
    struct,
    to_json,
    when,
)

from driftload.operators.flatten import split_arrays
from driftload.sources.scratch import stage
from driftload.sources.warehouse import Warehouse

# Source expressions for (label, amount, currency) in each child table.
_CHILD_COLUMNS = {
    "salaryvalues": ("type", "value", "currency"),
    "leaves": ("reason", "days", "NULL"),
    "skills": ("skills", "NULL", "NULL"),
    "shifts": ("NULL", "shifts", "NULL"),
}

# Source JSON keys. Each maps to a stored column with the same name in lowercase.
_PERSON_KEYS = ("id", "name", "isDeleted", "email", "phone")
_OBJECT_KEYS = {
    "attributes": (
        "position",
        "joinedOn",
        "satisfactionScore",
        "satisfactionScoe",
        "performanceScore",
        "teamSize",
    ),
    "address": ("street", "city", "state", "zip"),
}
_PAY_KEYS = ("type", "currency", "value")


def split_child_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write profiles as a flat ``profiles`` table and one ``profiles_<array>`` table per array.

    Reads the child tables back and returns their union in a common schema, with each parent's id.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    parent, children = split_arrays(warehouse.read("profile_records"), ["profile_id"])
    parent = warehouse.publish("profiles", parent)
    published = {
        name: warehouse.publish(f"profiles_{name}", df) for name, df in children.items()
    }
    aligned_children = (
        published[name].selectExpr(
            f"'{name}' AS child",
            "profile_id",
            "element_no",
            f"string({label}) AS label",
            f"bigint({amount}) AS amount",
            f"string({currency}) AS currency",
        )
        for name, (label, amount, currency) in _CHILD_COLUMNS.items()
    )
    return (
        reduce(DataFrame.union, aligned_children)
        .join(parent.select("profile_id", "id"), "profile_id")
        .select(
            "child", "profile_id", "element_no", "id", "label", "amount", "currency"
        )
    )


def export_nested_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the source records from stored rows and write them to ``nested_json`` as JSON Lines.

    Rows that differ only in their salary line form one record. Nulls and empty objects are omitted.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    employees = warehouse.read("employees")
    record_columns = [name for name in employees.columns if name not in _PAY_KEYS]
    # Pre-aggregate duplicate salary lines into counts and expand them only in the document, to
    # avoid shuffling many identical rows to a single task.
    records = (
        employees.groupBy(*record_columns, struct(*_PAY_KEYS).alias("line"))
        .count()
        .groupBy(*record_columns)
        .agg(
            F.sum("count").alias("salary_lines"),
            sort_array(collect_list(struct("line", "count"))).alias("lines"),
        )
    )
    salary_values = expr(
        "flatten(transform(lines, x -> array_repeat(x.line, int(x.count))))"
    )
    document = struct(
        *_alias_to_json_keys(_PERSON_KEYS),
        *(_struct_or_null(keys).alias(name) for name, keys in _OBJECT_KEYS.items()),
        salary_values.alias("salaryValues"),
    )
    document_json = to_json(document, {"ignoreNullFields": "true"}).alias("document")
    documents = stage(
        records.select("file_name", "id", "name", "salary_lines", document_json)
    )
    documents.select("document").write.text(warehouse.next_edition("nested_json"))
    return documents


def _alias_to_json_keys(keys: tuple[str, ...]) -> list[Column]:
    return [col(key.lower()).alias(key) for key in keys]


def _struct_or_null(keys: tuple[str, ...]) -> Column:
    has_value = reduce(or_, (isnotnull(key.lower()) for key in keys))
    return when(has_value, struct(*_alias_to_json_keys(keys)))
