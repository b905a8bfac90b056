"""Test streaming jobs across micro-batches and after a crash between write and commit."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from driftload.jobs import all_jobs
from driftload.sources.store import Table
from driftload.streaming.incidents import stream_failure_bursts
from driftload.streaming.landing import stream_schema_catalog
from driftload.streaming.records import stream_drop_repeated_records, stream_pay_changes
from driftload.streaming.runner import TriggerConfig
from tests.support.tables import JOB_SQL, add_rows, assert_same_rows, read_rows, run_sql


def run_with_crash_and_restart(spark, job, table: str, rows: list[dict], root: Path):
    """Stream two thirds of the rows, delete the last commit to simulate a crash, then resume."""
    data_dir = f"{root}/in"
    output_dir = f"{root}/out"
    batch_size = len(rows) // 3
    add_rows(data_dir, table, rows[:batch_size])
    add_rows(data_dir, table, rows[batch_size : 2 * batch_size])
    job(spark, data_dir, output_dir, TriggerConfig(files_per_batch=1))

    (commits_dir,) = Path(output_dir).glob("*_progress/commits")
    (commits_dir / "1").unlink()
    (commits_dir / ".1.crc").unlink(missing_ok=True)
    add_rows(data_dir, table, rows[2 * batch_size :])
    return job(spark, data_dir, output_dir, TriggerConfig(files_per_batch=1))


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_latest_record", "employee_records"),
        ("stream_daily_volume", "employee_records"),
        ("stream_pay_changes", "employee_records"),
        ("stream_task_durations", "task_events"),
        ("stream_failure_bursts", "task_events"),
    ],
)
def test_stream_output_is_exactly_once_after_restart(
    spark, awkward_dir, tmp_path, name, table
):
    rows = read_rows(awkward_dir, table)
    random.Random(0).shuffle(rows)
    result = run_with_crash_and_restart(spark, all_jobs()[name], table, rows, tmp_path)
    assert_same_rows(result, run_sql(awkward_dir, JOB_SQL[name])[1])


def test_schema_catalog_counts_each_file_once_after_restart(
    spark, awkward_dir, tmp_path
):
    files = read_rows(awkward_dir, "landing_files")
    result = run_with_crash_and_restart(
        spark, stream_schema_catalog, "landing_files", files, tmp_path
    )
    assert_same_rows(result, stream_schema_catalog(spark, awkward_dir))


def test_stream_deduplicates_records_by_content(spark, data_dir, tmp_path):
    records = read_rows(data_dir, "employee_records")
    content_by_id = {
        r["record_id"]: repr(r | {"record_id": 0, "arrived_at": 0}) for r in records
    }
    job = stream_drop_repeated_records
    deduplicated = run_with_crash_and_restart(
        spark, job, "employee_records", records, tmp_path
    ).collect()
    assert sorted(content_by_id[row.record_id] for row in deduplicated) == sorted(
        set(content_by_id.values())
    )
    assert (
        "salaryvalues"
        in Table(spark, f"{tmp_path}/out/distinct_records").read().columns
    )


def test_late_event_merges_two_incidents(spark, tmp_path):
    start = datetime(2024, 1, 1)

    def process_failures_at(*hours: float) -> list[tuple]:
        failure = {"run_id": 1, "task_key": "flow__load_file", "state": "failed"}
        event_times = {int(hour * 60): start + timedelta(hours=hour) for hour in hours}
        events = [
            failure | {"event_id": n, "logged_at": time}
            for n, time in event_times.items()
        ]
        add_rows(tmp_path, "task_events", events)
        incidents_df = stream_failure_bursts(spark, str(tmp_path), f"{tmp_path}/out")
        return sorted(
            (row.first_at.hour, row.event_count) for row in incidents_df.collect()
        )

    assert process_failures_at(0, 2, 5, 7) == [(0, 1), (2, 1), (5, 1), (7, 1)]
    assert process_failures_at(3.5, 5) == [(0, 1), (2, 3), (7, 1)]


def test_late_record_retracts_stale_pay_change(spark, tmp_path):
    for record_ids in ([1, 3], [2]):
        salaries = {n: [{"type": "Base", "value": 10 * n}] for n in record_ids}
        records = [
            {"record_id": n, "id": "a", "salaryvalues": pay}
            for n, pay in salaries.items()
        ]
        add_rows(tmp_path, "employee_records", records)
    result = stream_pay_changes(
        spark, str(tmp_path), f"{tmp_path}/out", TriggerConfig(files_per_batch=1)
    )
    assert_same_rows(result.select("old_pay", "new_pay"), [(10, 20), (20, 30)])
    changelog_df = (
        Table(spark, f"{tmp_path}/out/pay_changes")
        .read()
        .where("new_pay - old_pay = 20")
    )
    assert_same_rows(changelog_df.select("change"), [("insert",), ("delete",)])
