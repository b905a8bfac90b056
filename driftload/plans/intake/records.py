"""Validate delivered records before they are merged."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    datediff,
    explode,
    expr,
    get,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from driftload.functions.expressions import true_condition_names, once
from driftload.functions.paths import file_date
from driftload.operators.ordered import order_rows, max_before
from driftload.operators.skew import join_lookup
from driftload.sources.scratch import stage, workspace
from driftload.sources.warehouse import Warehouse
from driftload.staff import DELIVERY_COLUMNS, has_pay_lines


def with_rule_violations(records: DataFrame) -> DataFrame:
    """Add a ``rules`` column listing the rules each record violates, evaluated independently."""

    def has_null(field: str) -> Column:
        """Check whether ``field`` is null in any pay line, relying on nulls sorting first.

        Unlike ``exists``, this supports codegen, so it is compiled together with the other rules.
        """
        return get(sort_array(f"salaryvalues.{field}"), 0).isNull()

    rules = {
        "missing_id": expr("nvl(trim(id), '') = ''"),
        "padded_id": expr("trim(id) NOT IN ('', id)"),
        "repeated_id": expr("record_id > first_record"),
        "no_salary": ~has_pay_lines(),
        "incomplete_salary": has_pay_lines()
        & (has_null("type") | has_null("currency") | has_null("value")),
        "bad_file_date": file_date("file_name").isNull(),
    }
    return join_lookup(
        records, _find_duplicate_ids(records), ["id", *DELIVERY_COLUMNS], "left"
    ).select(*records.columns, once(true_condition_names(rules)).alias("rules"))


def validate_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reject records that a merge would drop, duplicate or date incorrectly.

    Every record goes to either ``accepted_records`` or ``rejected_records``. Returns one row per
    rejected record and violated rule.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    with workspace(spark):
        validated = with_rule_violations(warehouse.read("employee_records"))
        warehouse.output("accepted_records").replace(
            validated.where("size(rules) = 0").drop("rules")
        )
        rejected = warehouse.publish(
            "rejected_records", validated.where("size(rules) > 0")
        )
    return rejected.select(
        "record_id", explode("rules").alias("rule"), "file_name", "id"
    )


def find_conflicting_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids with conflicting records within a delivery, and the fields that differ.

    A merge keeps all such records, leaving the table inconsistent. Exact duplicates do not conflict.
    """
    records = Warehouse(spark, data_dir).read("employee_records")
    fields = sorted(records.drop("record_id", "id", *DELIVERY_COLUMNS).columns)
    # JSON distinguishes null from empty values at any depth, which hashing directly would not.
    json_columns = (
        to_json(struct(name), {"ignoreNullFields": "false"}) for name in fields
    )
    conflict_checks = {name: F.min(name) != F.max(name) for name in fields}
    return (
        join_lookup(
            records,
            _find_duplicate_ids(records),
            ["id", *DELIVERY_COLUMNS],
            "left_semi",
        )
        .withColumns(dict(zip(fields, map(xxhash64, json_columns), strict=True)))
        .groupBy("file_name", "arrived_at", "id")
        .agg(
            count("*").alias("record_count"),
            array_join(true_condition_names(conflict_checks), ",").alias(
                "differing_fields"
            ),
        )
        .where("differing_fields != ''")
    )


def late_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days between each delivery's file date and arrival, and its outdated id count.

    An id is outdated in a delivery if it appeared in an earlier delivery with a later file date.
    """
    delivered_ids = (
        Warehouse(spark, data_dir)
        .read("employee_records")
        .groupBy("id", *DELIVERY_COLUMNS)
        .agg(count("*").alias("records"))
        .withColumn("file_date", file_date("file_name"))
    )
    days_late = datediff(col("arrived_at").cast("date"), "file_date").cast("bigint")
    return (
        order_rows(delivered_ids, DELIVERY_COLUMNS, within=["id"])
        .add(newest_before=max_before("file_date"))
        .rows.groupBy(
            "file_name", "arrived_at", "file_date", days_late.alias("days_late")
        )
        .agg(
            F.sum("records").alias("record_count"),
            count("id").alias("id_count"),
            expr("count(id) FILTER (WHERE newest_before > file_date)").alias(
                "outdated_ids"
            ),
        )
    )


def _find_duplicate_ids(records: DataFrame) -> DataFrame:
    """Return ids duplicated within a delivery, with their lowest record id as ``first_record``."""
    return stage(
        records.where("id IS NOT NULL")
        .groupBy("id", *DELIVERY_COLUMNS)
        .agg(F.min("record_id").alias("first_record"), count("*").alias("copies"))
        .where("copies > 1")
    )
