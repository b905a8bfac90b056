"""Streaming aggregates held in Spark's state store. Each batch upserts the keys it changed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnull,
    max_by,
    struct,
    when,
)

from driftload.functions.paths import file_date
from driftload.functions.times import micros_between
from driftload.sources.warehouse import Warehouse
from driftload.staff import (
    EMPLOYEE_RECORDS_SCHEMA,
    TERMINAL_STATES,
    TASK_EVENTS_SCHEMA,
    pay_line_count,
)
from driftload.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    read_or_empty,
    run_stream,
)


def stream_latest_record(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Maintain each employee's latest record by file date in ``latest_records``.

    Late-arriving files do not overwrite records with a newer file date.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    output_fields = struct(
        "record_id",
        "name",
        "attributes.position",
        "isdeleted",
        "file_name",
        "file_date",
    )
    latest = (
        warehouse.stream(
            "employee_records", EMPLOYEE_RECORDS_SCHEMA, pace.files_per_batch
        )
        .where("id IS NOT NULL")
        .withColumn("file_date", file_date("file_name"))
        .groupBy("id")
        .agg(
            max_by(output_fields, struct("file_date", "arrived_at", "record_id")).alias(
                "latest"
            ),
            count("*").alias("records_seen"),
        )
        .select("id", "latest.*", "records_seen")
    )
    return _upsert_streaming_aggregate(
        latest, ["id"], warehouse, "latest_records", pace
    )


def stream_daily_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Maintain counts per arrival date in ``daily_volume``.

    Counts cover records, flattened rows, silently dropped records and late data. A record is late
    if it arrives more than one day after the date in its file name.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    volume = (
        warehouse.stream(
            "employee_records", EMPLOYEE_RECORDS_SCHEMA, pace.files_per_batch
        )
        .select(
            "id",
            col("arrived_at").cast("date").alias("arrival_date"),
            file_date("file_name").alias("file_date"),
            pay_line_count().alias("lines"),
        )
        .groupBy("arrival_date")
        .agg(
            count("*").alias("record_count"),
            F.sum("lines").alias("flat_rows"),
            count_if(col("lines") == 0).alias("without_salary"),
            count_if(isnull("id")).alias("without_id"),
            count_if(datediff("arrival_date", "file_date") > 1).alias("late_records"),
            count_if(isnull("file_date")).alias("undated_records"),
        )
    )
    return _upsert_streaming_aggregate(
        volume, ["arrival_date"], warehouse, "daily_volume", pace
    )


def stream_task_durations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Pair the start and end events of each task attempt in ``task_attempts``.

    Events may be out of order, duplicated or missing. Columns for missing events stay null.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    key_columns = ["run_id", "task_key", "try_number"]
    is_start = col("state") == "running"
    attempts = (
        warehouse.stream("task_events", TASK_EVENTS_SCHEMA, pace.files_per_batch)
        .where(is_start | col("state").isin(*TERMINAL_STATES))
        .groupBy(*key_columns)
        .agg(
            F.min(when(is_start, col("logged_at"))).alias("started_at"),
            F.max(when(~is_start, struct("logged_at", "event_id", "state"))).alias(
                "end"
            ),
        )
        .select(
            *key_columns,
            "started_at",
            col("end.logged_at").alias("ended_at"),
            col("end.state").alias("end_state"),
            micros_between(col("started_at"), col("end.logged_at")).alias(
                "duration_micros"
            ),
        )
    )
    return _upsert_streaming_aggregate(
        attempts, key_columns, warehouse, "task_attempts", pace
    )


def _upsert_streaming_aggregate(
    aggregate: DataFrame,
    key_columns: Sequence[str],
    warehouse: Warehouse,
    name: str,
    pace: TriggerConfig,
) -> DataFrame:
    table = warehouse.keyed_output(name, key_columns)
    run_stream(
        aggregate, table.put, warehouse.output_path(f"{name}_progress"), pace, "update"
    )
    return read_or_empty(table, aggregate.schema)
