"""Reports on the task events of past load runs. Duplicate events are counted once."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    regexp_replace,
    struct,
    unix_date,
    when,
)

from driftload.functions.paths import file_name
from driftload.functions.times import parse_local_timestamp
from driftload.sources.warehouse import Warehouse
from driftload.staff import TERMINAL_STATES, SUCCESS_MESSAGE, task_flow, task_name

# Tasks with side effects, in execution order.
_WRITING_TASKS = ("record_schema", "load_file", "archive_file")


def run_status_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a notification to ``notices`` for each failed task and successful run not yet logged.

    A chat or email relay can consume that table. Returns the full table.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    is_failed = col("state") == "failed"
    failure_message = concat(lit("Task "), task_name(), lit(" failed."))
    # Build MM-dd-yyyy HH:mm:ss from the string so the session time zone has no effect.
    started_at = parse_local_timestamp(col("run_ts")).cast("string")
    run_time = regexp_replace(started_at, r"\A(\d{4})-(\d\d-\d\d)", "$2-$1")
    notices = (
        warehouse.read("task_events")
        .where(is_failed | _task_succeeded("archive_file"))
        .select(
            "event_id",
            "run_id",
            task_flow().alias("flow"),
            run_time.alias("run_time"),
            when(is_failed, "Fail").otherwise("Success").alias("status"),
            when(is_failed, failure_message)
            .otherwise(SUCCESS_MESSAGE)
            .alias("message"),
            when(is_failed, file_name("file_path")).alias("file_name"),
        )
        .distinct()
    )
    log = warehouse.output("notices")
    log.append(
        notices.join(log.read(), "event_id", "left_anti") if log.exists() else notices
    )
    return log.read()


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's start and end times, outcome, first failed task and retry count."""
    sort_key = _event_order()
    is_failed = col("state") == "failed"
    outcome = (
        when(bool_or(_task_succeeded("archive_file")), "Success")
        .when(bool_or(is_failed), "Fail")
        .otherwise("Unfinished")
    )
    return (
        Warehouse(spark, data_dir)
        .read("task_events")
        .groupBy("run_id")
        .agg(
            min_by(task_flow(), sort_key).alias("flow"),
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("ended_at"),
            outcome.alias("outcome"),
            min_by(task_name(), when(is_failed, sort_key)).alias("failed_task"),
            _count_events_in_state("retry").alias("retries"),
            max_by("file_path", when(isnotnull("file_path"), sort_key)).alias(
                "file_path"
            ),
        )
    )


def find_restart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unarchived files, each with the first task that has not succeeded in any run.

    ``schema_without_data`` flags files whose schema was recorded but whose rows were not loaded.
    """
    resume_at = coalesce(*(when(~col(task), task) for task in _WRITING_TASKS))
    return (
        Warehouse(spark, data_dir)
        .read("task_events")
        .where("file_path IS NOT NULL")
        .groupBy("file_path", "run_id")
        .agg(
            *(bool_or(_task_succeeded(task)).alias(task) for task in _WRITING_TASKS),
            _count_events_in_state("failed").alias("failures"),
            F.max(struct("logged_at", "event_id", "state")).alias("last"),
        )
        .groupBy("file_path")
        .agg(
            *(bool_or(task).alias(task) for task in _WRITING_TASKS),
            count("*").alias("run_count"),
            F.sum("failures").alias("failures"),
            F.max("last").alias("last"),
        )
        .where("NOT archive_file")
        .select(
            "file_path",
            resume_at.alias("resume_at"),
            expr("record_schema AND NOT load_file").alias("schema_without_data"),
            "run_count",
            "failures",
            col("last.state").alias("last_state"),
            col("last.logged_at").alias("last_logged_at"),
        )
    )


def task_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each task's daily and rolling seven-day failure rates, counting retries as failed."""
    daily_counts = (
        Warehouse(spark, data_dir)
        .read("task_events")
        .where(col("state").isin(*TERMINAL_STATES))
        .select(
            "event_id",
            "state",
            col("logged_at").cast("date").alias("log_date"),
            task_name().alias("task"),
        )
        .distinct()
        .groupBy("log_date", "task")
        .agg(
            count("*").alias("attempts"),
            count_if(col("state") == "retry").alias("retries"),
            count_if(col("state") == "failed").alias("failures"),
        )
    )
    # With one row per task per day, window partitions stay small regardless of the attempt count.
    window = (
        Window.partitionBy("task").orderBy(unix_date("log_date")).rangeBetween(-6, 0)
    )
    unsuccessful = col("retries") + col("failures")
    return daily_counts.withColumns(
        {
            "failure_rate": unsuccessful / col("attempts"),
            "week_failure_rate": F.sum(unsuccessful).over(window)
            / F.sum("attempts").over(window),
        }
    )


def _event_order() -> Column:
    return struct("logged_at", "event_id")


def _task_succeeded(task: str) -> Column:
    return (col("state") == "success") & (task_name() == task)


def _count_events_in_state(state: str) -> Column:
    return count_distinct(when(col("state") == state, col("event_id")))
