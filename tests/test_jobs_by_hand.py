"""Test job results and output tables on small synthetic inputs with hard-coded expectations."""

from datetime import date, datetime

import pytest

from driftload.plans.drift.batches import enforce_stored_types
from driftload.plans.flattening.tables import split_child_tables
from driftload.plans.intake.records import find_conflicting_records
from driftload.plans.merging.accounting import erased_values_report
from driftload.plans.merging.versions import roll_back_deliveries
from driftload.sources.store import Table
from tests.support.tables import add_rows, assert_same_rows


def record(
    day: int, key: str | None, *salaries: int, file_day: int | None = None, **overrides
) -> dict:
    """Build a record that arrived on January ``day``, in a file dated ``file_day`` (or ``day``)."""
    file_name = f"202501{file_day or day:02d}_x.json"
    delivery = {"arrived_at": datetime(2025, 1, day), "file_name": file_name}
    salary_values = [{"type": "Base", "value": value} for value in salaries]
    return delivery | {"id": key, "salaryvalues": salary_values} | overrides


def write_input_tables(data_dir, existing_rows: list[dict], records: list[dict]) -> str:
    lineage = {"file_name": "20241231_x.json", "load_timestamp": datetime(2024, 12, 31)}
    add_rows(data_dir, "employees", [row | lineage for row in existing_rows])
    add_rows(
        data_dir,
        "employee_records",
        [r | {"record_id": n} for n, r in enumerate(records)],
    )
    return str(data_dir)


def test_rollback_restores_previous_table_state(spark, tmp_path):
    bad_fields = {"attributes": {"satisfactionscoe": 1.0}}
    records = [
        record(1, "a", 1),
        record(2, "a", 2, **bad_fields),
        record(2, "b", 2),
        record(2, "c", 2),
    ]
    data_dir = write_input_tables(
        tmp_path, [{"id": key, "value": 0} for key in "abb"], records
    )
    report_df = roll_back_deliveries(spark, data_dir, f"{tmp_path}/out")
    expected_actions = [
        ("a", "from_delivery", 1),
        ("b", "from_table", 2),
        ("c", "removed", 0),
    ]
    assert_same_rows(
        report_df.select("id", "action", "restored_rows"), expected_actions
    )
    employees_df = Table(spark, f"{tmp_path}/out/employees").read()
    assert_same_rows(employees_df.select("id", "value"), [("a", 1), ("b", 0), ("b", 0)])


def test_detects_conflicts_only_within_same_delivery(spark, tmp_path):
    records = [
        record(1, "a", 1, name=""),
        record(1, "a", 2),
        record(1, "a", 1),
        record(2, "a", 3),
    ]
    records += [record(1, "b", 1)] * 2 + [record(1, None, 1), record(1, None, 2)]
    conflicts_df = find_conflicting_records(
        spark, write_input_tables(tmp_path, [], records)
    )
    assert_same_rows(
        conflicts_df.drop("file_name", "arrived_at"), [("a", 3, "name,salaryvalues")]
    )


def test_reports_values_that_merge_would_erase(spark, tmp_path):
    existing_rows = [{"id": key, "email": "x", "value": 0} for key in "aabc"]
    records = [
        record(1, "a", 1, email="y"),
        record(2, "a", 1, phone="1"),
        record(2, "c"),
    ]
    records += [record(2, "b", 1, email="y"), record(2, "new", 1, phone="2")]
    report_df = erased_values_report(
        spark, write_input_tables(tmp_path, existing_rows, records)
    )
    filtered_df = report_df.where("column_name IN ('email', 'phone', 'value')")
    assert_same_rows(
        filtered_df, [("email", 2, 1, 0), ("phone", 2, 0, 1), ("value", 2, 0, 0)]
    )


def test_casts_accepted_rows_and_leaves_rejected_rows_unchanged(spark, tmp_path):
    rows = [
        {"id": "fits", "value": 4.0, "teamsize": " 007", "isdeleted": 1, "zip": 501},
        {"id": "cents", "value": 4.5, "teamsize": "3"},
        {"id": "two", "teamsize": "4.0", "isdeleted": -1},
    ]
    add_rows(tmp_path, "staged_employees", rows)
    enforce_stored_types(spark, str(tmp_path), f"{tmp_path}/out")
    columns = "id", "value", "teamsize", "isdeleted"
    accepted_df = (
        Table(spark, f"{tmp_path}/out/accepted_rows").read().select(*columns, "zip")
    )
    assert_same_rows(accepted_df, [("fits", 4, 7, True, "501")])
    assert_same_rows(
        Table(spark, f"{tmp_path}/out/rejected_rows")
        .read()
        .select(*columns, "bad_columns"),
        [
            ("cents", 4.5, "3", None, ["value"]),
            ("two", None, "4.0", -1, ["isdeleted", "teamsize"]),
        ],
    )


def test_parent_table_is_flat_and_keeps_records_without_children(spark, tmp_path):
    workplace = {"desk": {"level": 2, "seat": 9}, "name": "North", "shifts": [1, 2]}
    profiles = [
        {"profile_id": 1, "name": "Ann", "skills": ["a", "b"], "workplace": workplace}
    ]
    add_rows(tmp_path, "profile_records", [*profiles, {"profile_id": 2, "id": "b"}])
    split_child_tables(spark, str(tmp_path), f"{tmp_path}/out")
    parents = (
        Table(spark, f"{tmp_path}/out/profiles").read().sort("profile_id").collect()
    )
    populated = [
        {key: value for key, value in row.asDict().items() if value} for row in parents
    ]
    assert populated == [
        {
            "profile_id": 1,
            "name": "Ann",
            "level": 2,
            "seat": 9,
            "workplace_name": "North",
        },
        {"profile_id": 2, "id": "b"},
    ]
