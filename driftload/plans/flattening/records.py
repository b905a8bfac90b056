"""Flatten nested employee and profile records. None of these jobs requires a shuffle."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, size, when

from driftload.functions.expressions import quoted
from driftload.functions.paths import file_date
from driftload.functions.times import timestamp_literal
from driftload.operators.flatten import flatten
from driftload.plans.calendar import RUN_TIME
from driftload.sources.warehouse import Warehouse

_PERSON_COLUMNS = (
    "id",
    "name",
    "isdeleted",
    "email",
    "phone",
    "attributes",
    "address",
    "salaryvalues",
)


def flatten_with_lineage(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return one row per salary line with its source file, file name date and load timestamp."""
    lineage = {
        "file_date": file_date("file_name"),
        "load_timestamp": timestamp_literal(run_time),
    }
    records = Warehouse(spark, data_dir).read("employee_records").drop("arrived_at")
    records = _reorder_columns(records, first=_PERSON_COLUMNS).withColumns(lineage)
    flattened = flatten(records, positions={"salaryvalues": "element_no"})
    return _reorder_columns(
        flattened, first=("record_id", "element_no"), last=("file_name", *lineage)
    )


def flatten_keep_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per salary line, or one with ``element_no`` 0 for a record that has none.

    ``salary_state`` indicates whether the salary array is ``null``, ``empty`` or ``filled``.
    """
    salary_state = (
        when(isnull("salaryvalues"), "null")
        .when(size("salaryvalues") == 0, "empty")
        .otherwise("filled")
    )
    records = Warehouse(spark, data_dir).read("employee_records").drop("arrived_at")
    records = _reorder_columns(records, first=_PERSON_COLUMNS).withColumn(
        "salary_state", salary_state
    )
    flattened = flatten(
        records, keep_empty=True, positions={"salaryvalues": "element_no"}
    )
    return _reorder_columns(
        flattened.fillna({"element_no": 0}),
        first=("record_id", "element_no", "salary_state"),
        last=("file_name",),
    )


def flatten_arrays_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross product of each profile's salary lines and leaves, as in a regular load."""
    profiles = _read_profiles(spark, data_dir, "salaryvalues", "leaves")
    flattened = flatten(
        profiles, positions={"salaryvalues": "salary_no", "leaves": "leave_no"}
    )
    return _reorder_columns(flattened, first=("profile_id", "salary_no", "leave_no"))


def flatten_arrays_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip each profile's salary lines, leaves and skills by position to avoid double counting."""
    profiles = _read_profiles(spark, data_dir, "salaryvalues", "leaves", "skills")
    flattened = flatten(
        profiles, arrays="zip", positions={"salaryvalues": "element_no"}
    )
    return _reorder_columns(
        flattened, first=("profile_id", "element_no")
    ).withColumnRenamed("skills", "skill")


def flatten_deep_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten skills and workplace to one row per profile, skill and shift, keeping all profiles."""
    flattened = flatten(
        _read_profiles(spark, data_dir, "skills", "workplace"), keep_empty=True
    )
    return _reorder_columns(
        flattened, first=("profile_id", "id", "name", "skills", "workplace_name")
    )


def _read_profiles(
    spark: SparkSession, data_dir: str, *nested_columns: str
) -> DataFrame:
    profiles = Warehouse(spark, data_dir).read("profile_records")
    return profiles.select("profile_id", "id", "name", *nested_columns)


def _reorder_columns(
    df: DataFrame, first: tuple[str, ...], last: tuple[str, ...] = ()
) -> DataFrame:
    """Move the ``first`` columns to the front and ``last`` to the end, ignoring missing ones."""
    middle = [name for name in df.columns if name not in first + last]
    return df.select(
        *(quoted(name) for name in (*first, *middle, *last) if name in df.columns)
    )
