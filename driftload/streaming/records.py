"""Record-level streaming jobs: deduplication and pay change detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, sha2, struct, to_json, unhex

from driftload.operators.ordered import order_rows, last_before
from driftload.operators.skew import join_lookup
from driftload.operators.upsert import compute_net_changes
from driftload.sources.scratch import stage, workspace
from driftload.sources.warehouse import Warehouse
from driftload.staff import EMPLOYEE_RECORDS_SCHEMA, first_pay_line
from driftload.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    read_or_empty,
    run_stream,
)

# To limit skew, a record is deduplicated in up to this many tasks before a final pass in one task.
_DUPLICATE_SALT_BUCKETS = 256

_PAY_CHANGE_SCHEMA = """record_id bigint, id string, old_pay bigint, old_currency string,
    new_pay bigint, new_currency string, file_name string"""


def stream_drop_repeated_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Append deduplicated records to ``distinct_records``, no matter how late duplicates arrive.

    Duplicates match on all columns except ``record_id`` and ``arrived_at``. The state store holds
    only their SHA-256 digest. Returns summary columns for the deduplicated records.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    records = warehouse.stream(
        "employee_records", EMPLOYEE_RECORDS_SCHEMA, pace.files_per_batch
    )
    content = struct(*records.drop("record_id", "arrived_at").columns)
    digest = unhex(sha2(to_json(content, {"ignoreNullFields": "false"}), 256))
    deduplicated = (
        records.withColumns(
            {"digest": digest, "salt": pmod("record_id", lit(_DUPLICATE_SALT_BUCKETS))}
        )
        .dropDuplicates(["digest", "salt"])
        .dropDuplicates(["digest"])
        .select(*records.columns)
    )
    table = warehouse.output("distinct_records")
    run_stream(
        deduplicated,
        table.append,
        warehouse.output_path("distinct_records_progress"),
        pace,
    )
    return read_or_empty(table, EMPLOYEE_RECORDS_SCHEMA).selectExpr(
        "record_id",
        "file_name",
        "id",
        "name",
        "attributes.position",
        "bigint(array_size(salaryvalues)) AS salary_lines",
    )


def stream_pay_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Append an event to ``pay_changes`` whenever an employee's base pay changes between records.

    Records are ordered by ``record_id``, regardless of arrival order. An out-of-order record can
    invalidate an earlier event, which is then retracted by appending it again with ``change`` set
    to ``delete``. Corrected events are appended as ``insert``. Returns events net of retractions.

    Each employee's latest pay is stored in the ``last_pay`` table because per-key state would send
    all records with a placeholder id through a single task. The full pay history is stored in
    ``seen_pay``, which is read only for employees with out-of-order records.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    changes_table = warehouse.output("pay_changes")
    pay_history = warehouse.output("seen_pay")
    last_pay = warehouse.keyed_output("last_pay", ["id"])
    pay_records = (
        warehouse.stream(
            "employee_records", EMPLOYEE_RECORDS_SCHEMA, pace.files_per_batch
        )
        .select("id", "record_id", "file_name", first_pay_line("Base").alias("pay"))
        .where("id IS NOT NULL AND pay.value IS NOT NULL")
    )

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        pay_history.append(batch, batch_label)
        timeline = pay_history.read_last_write()
        existing = last_pay.read_if_exists(without=batch_label)
        with workspace(spark):
            if existing is None:
                changes = _detect_pay_changes(timeline).withColumn(
                    "change", lit("insert")
                )
            else:
                previous = _get_previous_pay(
                    timeline, existing, pay_history.read_if_exists(without=batch_label)
                )
                timeline = timeline.unionByName(previous)
                changes = compute_net_changes(
                    _detect_pay_changes(previous), _detect_pay_changes(timeline)
                ).drop("copies")
            changes_table.append(changes, batch_label)
            latest = max_by(struct("record_id", "file_name", "pay"), "record_id").alias(
                "last"
            )
            last_pay.put(
                timeline.groupBy("id").agg(latest).select("id", "last.*"), batch_label
            )

    run_stream(
        pay_records, write_batch, warehouse.output_path("pay_changes_progress"), pace
    )
    changelog = read_or_empty(changes_table, f"{_PAY_CHANGE_SCHEMA}, change string")
    inserts, deletes = (
        changelog.where(col("change") == change) for change in ("insert", "delete")
    )
    return inserts.drop("change").exceptAll(deletes.drop("change"))


def _get_previous_pay(
    batch: DataFrame, last_pay: DataFrame, pay_history: DataFrame
) -> DataFrame:
    """Return the last pay per employee in the batch, or their full history if a record is late."""
    min_record_ids = batch.groupBy("id").agg(F.min("record_id").alias("oldest"))
    existing = stage(last_pay.join(min_record_ids, "id"))
    in_order = existing.where("record_id < oldest")
    out_of_order = existing.where("record_id > oldest")
    if out_of_order.isEmpty():
        return in_order.drop("oldest")
    histories = join_lookup(pay_history, out_of_order.select("id"), ["id"], "left_semi")
    return in_order.drop("oldest").unionByName(stage(histories))


def _detect_pay_changes(timeline: DataFrame) -> DataFrame:
    ordered = order_rows(timeline, ["record_id"], ["id"]).add(old=last_before("pay"))
    return ordered.rows.where("old != pay").selectExpr(
        "record_id",
        "id",
        "old.value AS old_pay",
        "old.currency AS old_currency",
        "pay.value AS new_pay",
        "pay.currency AS new_currency",
        "file_name",
    )
