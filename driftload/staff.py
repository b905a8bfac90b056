"""Staff feed definitions: file naming, schemas and delivery ordering.

The operators are feed-agnostic; the jobs pass these values to them.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, expr, get

from driftload.functions.times import timestamp_literal
from driftload.operators.flatten import flatten

FILE_SUFFIX = "_employees_details.json"
LINES_SUFFIX = "_employees_details.jsonl"

# Notification sent to pipeline operators after a file is loaded.
SUCCESS_MESSAGE = "Pipeline processed with success"

KEY_COLUMNS = ("id",)
# A delivery is a single arrival of a file. These columns identify and order deliveries.
DELIVERY_COLUMNS = ("arrived_at", "file_name")
RECORD_ORDER = (*DELIVERY_COLUMNS, "record_id")
# Stored columns that track each row's origin.
LINEAGE_COLUMNS = ("file_name", "load_timestamp")

# The schema that producers are expected to deliver, using the source field names.
DECLARED_RECORD_SCHEMA = """
    id string, name string, isDeleted boolean, email string, phone string,
    attributes struct<position: string, joinedOn: string, satisfactionScore: double,
                      performanceScore: double, teamSize: bigint>,
    address struct<street: string, city: string, state: string, zip: string>,
    salaryValues array<struct<type: string, currency: string, value: bigint>>"""
# The loader reserves these fields' column names so that no other field can claim them.
KNOWN_FIELDS_SCHEMA = f"{DECLARED_RECORD_SCHEMA}, department string"

EMPLOYEE_RECORDS_SCHEMA = """
    record_id bigint, file_name string, arrived_at timestamp_ntz, id string, name string,
    attributes struct<joinedon: string, performancescore: double, position: string,
                      satisfactionscoe: double, satisfactionscore: double, teamsize: bigint>,
    salaryvalues array<struct<currency: string, type: string, value: bigint>>,
    isdeleted boolean,
    address struct<city: string, state: string, street: string, zip: string>,
    phone string, email string"""

EMPLOYEES_SCHEMA = """
    city string, currency string, email string, file_name string, id string, isdeleted boolean,
    joinedon string, load_timestamp timestamp_ntz, name string, performancescore double,
    phone string, position string, satisfactionscoe double, satisfactionscore double,
    state string, street string, teamsize bigint, type string, value bigint, zip string"""

TASK_EVENTS_SCHEMA = """
    event_id bigint, run_id bigint, task_key string, try_number int, state string,
    logged_at timestamp_ntz, run_ts string, file_path string"""

# States that end a task attempt; 'retry' is a failure that will be retried.
TERMINAL_STATES = ("success", "retry", "failed")

LANDING_FILES_SCHEMA = "path string, modified_at timestamp_ntz, content string"

# Pipeline metadata tables. Unlike the employee tables, these have no schema drift.
FIXED_SCHEMAS = {
    "landing_files": LANDING_FILES_SCHEMA,
    "archived_files": "path string, size_bytes bigint, modified_at timestamp_ntz",
    "schema_history": """
        id bigint, schema string, version string, file_name string, load_timestamp timestamp_ntz""",
    "task_events": TASK_EVENTS_SCHEMA,
}


def pay_line_count() -> Column:
    """Return the number of rows a record flattens to, reading only one pay line field."""
    return expr("bigint(nvl(array_size(salaryvalues.type), 0))")


def has_pay_lines() -> Column:
    """Return whether a record flattens to at least one row."""
    return pay_line_count() > 0


def first_pay_line(pay_type: str) -> Column:
    """Return a record's first pay line whose type exactly matches ``pay_type``, or null."""
    position = array_position("salaryvalues.type", pay_type)
    return get("salaryvalues", (position - 1).cast("int"))


def task_flow() -> Column:
    """Extract the flow name from a task key of the form ``<flow>__<task>__<date>``."""
    return expr("split_part(task_key, '__', 1)")


def task_name() -> Column:
    """Extract the task name from a task key, or an empty string if the key has no delimiter."""
    return expr("split_part(task_key, '__', 2)")


def to_stored_rows(
    records: DataFrame, run_time: datetime, keep_empty: bool = False
) -> DataFrame:
    """Flatten records to one stored row per pay line, with ``run_time`` as the load timestamp."""
    flattened = flatten(records.drop("record_id", "arrived_at"), keep_empty=keep_empty)
    return flattened.withColumn("load_timestamp", timestamp_literal(run_time))
