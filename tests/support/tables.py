"""Helpers for writing small input tables and comparing results regardless of row order."""

import math
import os
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import driftload

TEXT = pa.string()
WHOLE = pa.int64()
REAL = pa.float64()
FLAG = pa.bool_()
TIMESTAMP = pa.timestamp("us")

_PAY_FIELDS = {"currency": TEXT, "type": TEXT, "value": WHOLE}
_ADDRESS_FIELDS = {"city": TEXT, "state": TEXT, "street": TEXT, "zip": TEXT}
_ATTRIBUTE_FIELDS = {
    "joinedon": TEXT,
    "performancescore": REAL,
    "position": TEXT,
    "satisfactionscoe": REAL,
    "satisfactionscore": REAL,
    "teamsize": WHOLE,
}
_PERSON_FIELDS = {
    "id": TEXT,
    "name": TEXT,
    "isdeleted": FLAG,
    "phone": TEXT,
    "email": TEXT,
}
_LINEAGE_FIELDS = {"file_name": TEXT, "load_timestamp": TIMESTAMP}

SCHEMAS = {
    "landing_files": {"path": TEXT, "modified_at": TIMESTAMP, "content": TEXT},
    "archived_files": {"path": TEXT, "size_bytes": WHOLE, "modified_at": TIMESTAMP},
    "employee_records": {
        "record_id": WHOLE,
        "file_name": TEXT,
        "arrived_at": TIMESTAMP,
        **_PERSON_FIELDS,
        "attributes": pa.struct(_ATTRIBUTE_FIELDS),
        "salaryvalues": pa.list_(pa.struct(_PAY_FIELDS)),
        "address": pa.struct(_ADDRESS_FIELDS),
    },
    "profile_records": {
        "profile_id": WHOLE,
        "id": TEXT,
        "name": TEXT,
        "salaryvalues": pa.list_(pa.struct(_PAY_FIELDS)),
        "leaves": pa.list_(pa.struct({"days": WHOLE, "reason": TEXT})),
        "skills": pa.list_(TEXT),
        "workplace": pa.struct(
            {
                "desk": pa.struct({"level": WHOLE, "seat": WHOLE}),
                "name": TEXT,
                "shifts": pa.list_(WHOLE),
            }
        ),
    },
    "employees": dict(
        sorted(
            (
                _PERSON_FIELDS
                | _ATTRIBUTE_FIELDS
                | _ADDRESS_FIELDS
                | _PAY_FIELDS
                | _LINEAGE_FIELDS
            ).items()
        )
    ),
    "staged_employees": {
        **dict.fromkeys(
            ["id", "name", "department", "position", "joinedon", "teamsize"], TEXT
        ),
        **dict.fromkeys(["city", "currency", "type"], TEXT),
        **dict.fromkeys(["isdeleted", "satisfactionscore", "zip"], WHOLE),
        **dict.fromkeys(["performancescore", "value"], REAL),
        "remote": FLAG,
        **_LINEAGE_FIELDS,
    },
    "schema_history": {"id": WHOLE, "schema": TEXT, "version": TEXT, **_LINEAGE_FIELDS},
    "task_events": {
        "event_id": WHOLE,
        "run_id": WHOLE,
        "task_key": TEXT,
        "try_number": pa.int32(),
        "state": TEXT,
        "logged_at": TIMESTAMP,
        "run_ts": TEXT,
        "file_path": TEXT,
    },
    "events": {"event_id": WHOLE, "props": TEXT},
}

# Reference SQL stored next to each job's code, keyed by job name.
JOB_SQL = {
    file.stem: file.read_text()
    for file in sorted(Path(driftload.__file__).parent.rglob("*.sql"))
}


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not start Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def add_rows(data_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet file, creating the table if needed."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name]))
    part_index = len(list(table_dir.iterdir()))
    part_file = table_dir / f"part-{part_index:03d}.parquet"
    pq.write_table(table, part_file)
    # Streaming sources order files by modification time, so each file needs a unique one.
    os.utime(part_file, (1_700_000_000 + part_index,) * 2)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of an input table."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the input tables and return its column names and rows."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table_name} AS FROM '{files}'")
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets, rounding doubles to 12 significant digits."""
    actual_counts = _to_multiset(actual)
    expected_counts = _to_multiset(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"surplus {extra[:3]}, missing {missing[:3]}"


def _to_multiset(rows: DataFrame | Iterable) -> Counter:
    return Counter(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def _normalize_value(value):
    if isinstance(value, tuple | list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return "not a number" if math.isnan(value) else float(f"{value:.12g}")
    return value
