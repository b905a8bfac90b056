"""Report the changes that merges make and the stale rows they leave in the table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from driftload.functions.expressions import quoted
from driftload.functions.paths import file_date
from driftload.operators.flatten import flatten
from driftload.operators.ordered import order_rows, last_before, sum_before
from driftload.operators.reconcile import union_widened
from driftload.operators.upsert import LatestDeliveries, compute_net_changes
from driftload.sources.warehouse import Warehouse
from driftload.staff import (
    DELIVERY_COLUMNS,
    KEY_COLUMNS,
    LINEAGE_COLUMNS,
    has_pay_lines,
    pay_line_count,
)

_PUBLISHED_COLUMNS = ("id", "name", "position", "type", "currency", "value")


def merge_change_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the net inserts and deletes from merging all deliveries to ``employee_changes``.

    A replica can apply them instead of doing a full reload. Rows redelivered unchanged are omitted.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    records = warehouse.read("employee_records").where(has_pay_lines())
    latest = LatestDeliveries(records, KEY_COLUMNS, DELIVERY_COLUMNS, unkeyed="drop")
    old_rows = latest.replaced(warehouse.read("employees")).select(*_PUBLISHED_COLUMNS)
    new_rows = flatten(latest.winning(records)).select(*_PUBLISHED_COLUMNS)
    return warehouse.publish(
        "employee_changes", compute_net_changes(old_rows, new_rows)
    )


def erased_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, for each stored column, the employees who would lose or gain a value in the merge.

    A merge replaces entire records, so a field missing from a file becomes null. Use this report to
    decide whether ``upsert_patch_fields`` is needed. Only stored ids that are redelivered count.
    """
    warehouse = Warehouse(spark, data_dir)
    stored = warehouse.read("employees").drop(*LINEAGE_COLUMNS)
    records = warehouse.read("employee_records").where(has_pay_lines())
    delivered = flatten(
        LatestDeliveries(
            records, KEY_COLUMNS, DELIVERY_COLUMNS, unkeyed="drop"
        ).winning(records)
    )
    column_names = dict(enumerate(stored.drop(*KEY_COLUMNS).columns))
    sides = {"had": isnull("record_id"), "has": isnotnull("record_id")}
    non_null_flags = (
        bool_or(is_side & quoted(name).isNotNull()).alias(f"{side}_{i}")
        for side, is_side in sides.items()
        for i, name in column_names.items()
    )
    replaced_ids = (
        union_widened(stored, delivered)
        .groupBy(*KEY_COLUMNS)
        .agg(
            *non_null_flags,
            *(bool_or(is_side).alias(side) for side, is_side in sides.items()),
        )
        .where("had AND has")
    )
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            expr("count(*) AS ids_replaced"),
            expr(f"count_if(had_{i} AND NOT has_{i}) AS ids_erased"),
            expr(f"count_if(has_{i} AND NOT had_{i}) AS ids_gained"),
        )
        for i, name in column_names.items()
    )
    return replaced_ids.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )


def delivery_merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and ids each delivery adds and replaces, and the resulting table size.

    No merge is run: a delivery deletes exactly the rows previously loaded for each of its ids.
    """
    warehouse = Warehouse(spark, data_dir)
    records = warehouse.read("employee_records").withColumn("lines", pay_line_count())
    # A non-empty delivery always replaces the null-id rows, even if it contains none itself.
    line_counts_expr = (
        "inline(array(struct(id, lines), struct(string(NULL) AS id, 0L AS lines)))"
    )
    delivered = records.where("lines > 0").selectExpr(
        *DELIVERY_COLUMNS, line_counts_expr
    )
    # Treat the stored table as a delivery with null delivery columns, so it sorts first.
    stored = warehouse.read("employees").selectExpr("id", "1L AS lines")
    versions = (
        delivered.unionByName(stored, allowMissingColumns=True)
        .groupBy("id", *DELIVERY_COLUMNS)
        .agg(F.sum("lines").alias("added"))
    )
    changes = (
        order_rows(versions, DELIVERY_COLUMNS, within=["id"])
        .add(deleted=last_before("added"))
        .rows
    )
    deliveries = (
        changes.unionByName(
            records.select(*DELIVERY_COLUMNS, "record_id"), allowMissingColumns=True
        )
        .groupBy("file_name", "arrived_at")
        .agg(
            count("record_id").alias("record_count"),
            zeroifnull(F.sum("added")).alias("rows_added"),
            zeroifnull(F.sum("deleted")).alias("rows_deleted"),
            expr("count(id) FILTER (WHERE deleted IS NULL)").alias("ids_new"),
            expr("count(id) FILTER (WHERE deleted IS NOT NULL)").alias("ids_replaced"),
        )
    )
    net_rows_added = col("rows_added") - col("rows_deleted")
    return (
        order_rows(deliveries, DELIVERY_COLUMNS)
        .add(rows_before=sum_before(net_rows_added))
        .rows.where("record_count > 0")
        .withColumn("table_rows", col("rows_before") + net_rows_added)
        .drop("rows_before")
    )


def stale_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids whose loaded rows are not from their delivery with the latest file date.

    The reason is ``late_file`` if a late-arriving file overwrote them, ``no_salary`` if the newest
    delivery had no pay lines for the id, or ``never_loaded`` if no delivery had any.
    """
    has_rows = has_pay_lines().alias("has_rows")
    delivery = struct(*DELIVERY_COLUMNS).alias("delivery")
    reason = (
        when(isnull("loaded"), "never_loaded")
        .when(~col("newest.has_rows"), "no_salary")
        .otherwise("late_file")
    )
    return (
        Warehouse(spark, data_dir)
        .read("employee_records")
        .where("id IS NOT NULL")
        .select("id", file_date("file_name").alias("file_date"), delivery, has_rows)
        .groupBy("id")
        .agg(
            expr("max(delivery) FILTER (WHERE has_rows)").alias("loaded"),
            F.max(struct("file_date", "delivery", "has_rows")).alias("newest"),
        )
        .where("NOT loaded <=> newest.delivery")
        .select(
            "id",
            reason.alias("reason"),
            col("loaded.file_name").alias("loaded_file"),
            col("newest.delivery.file_name").alias("newest_file"),
        )
    )
