"""Tests for pre-load drift detection and for salvaging records from malformed files."""

import json
from driftload.plans.drift.previews import (
    compare_value_distributions,
    preview_table_changes,
    value_drift_report,
)
from driftload.plans.intake.salvage import (
    salvage_broken_files,
    extract_complete_records,
)
from tests.support import plain
from tests.support.awkward import SUFFIX, TIMES
from tests.support.tables import add_rows, assert_same_rows, make_df, read_rows


def test_preview_reports_first_file_requiring_each_schema_change(spark, tmp_path):
    team_sizes = {"a": 4, "b": 4.5, "c": "many", "d": "few"}
    files = [
        {
            "path": name + SUFFIX,
            "modified_at": TIMES[0],
            "content": json.dumps(
                {"attributes": {"teamSize": size}, "Desk": {"Seat": 1}}
            ),
        }
        for name, size in team_sizes.items()
    ]
    add_rows(tmp_path, "landing_files", files)
    add_rows(tmp_path, "employees", [])
    expected = [
        ("teamsize", "widen", "bigint", "string", "attributes.teamSize", f"c{SUFFIX}"),
        ("seat", "add", None, "bigint", "Desk.Seat", f"a{SUFFIX}"),
    ]
    assert_same_rows(preview_table_changes(spark, str(tmp_path)), expected)


def test_detects_drift_in_units_formats_and_null_rates(spark):
    def make_sample_df(*columns: str):
        return spark.range(1000).selectExpr("'x' || id AS same", *columns)

    stored_df = make_sample_df(
        "1100 AS pay", "lpad(id, 3, '0') AS zip", "'x' AS gone", "md5('a' || id) AS hex"
    )
    incoming_df = make_sample_df(
        "110000 AS pay", "id AS zip", "string(NULL) AS gone", "md5('b' || id) AS hex"
    )
    expected = [
        ("same", 0.0, 0.0, 0.0, None),
        ("pay", 0.0, 0.0, 1.0, "2^16"),
        ("zip", 0.0, 0.0, 0.1, "99"),
        ("gone", 0.0, 1.0, None, None),
        ("hex", 0.0, 0.0, 0.0, None),
    ]
    assert_same_rows(compare_value_distributions(stored_df, incoming_df), expected)


def test_drift_report_includes_null_rates_for_all_shared_columns(spark, data_dir):
    def get_null_rate(table: str, column: str) -> float | None:
        values = [row[column] for row in tables[table]]
        return values.count(None) / len(values) if values else None

    tables = {
        name: read_rows(data_dir, name) for name in ("employees", "staged_employees")
    }
    report = value_drift_report(spark, data_dir).collect()
    expected = [
        (row[0], *(get_null_rate(table, row[0]) for table in tables)) for row in report
    ]
    assert len(report) == 13
    assert_same_rows([row[:3] for row in report], expected)
    drifted_columns = {row.column_name for row in report if row.drifted}
    assert ("isdeleted" in drifted_columns) == bool(tables["employees"])


def test_truncated_file_yields_exactly_its_complete_records(spark):
    # Truncate a synthetic file at every character offset.
    records = [
        '{"id": "}],\\"é"}',
        '{"id": "b", "pay": [{"value": 1}, {"value": 2}]}',
        "{}",
    ]
    text = "[" + ",\n".join(records) + "]"
    truncated_files = [(str(end), text[:end]) for end in range(len(text))]
    expected = [
        (path, record_no, record)
        for path, content in truncated_files
        for record_no, record in enumerate(records, 1)
        if record in content
    ]
    assert_same_rows(
        extract_complete_records(
            make_df(spark, "path string, content string", truncated_files)
        ),
        expected,
    )


def test_salvage_skips_invalid_records_and_stops_at_syntax_errors(spark):
    # Synthetic invalid files, mapped to the 1-based positions of their recoverable records.
    cases = {
        '\ufeff{"a": 1}{"a": 2}': [1, 2],
        '[{"a": 1}, 7, null, {"a": 2},]': [1, 4],
        '[{"a": 1, "a": 2}, {"a": NaN}, {"a": 3}]': [3],
        '[{"a": 1}, {"a": 2,}, {"a": 3}]': [1],
        '<html>{"a": 1}</html>': [],
    }
    salvaged_df = extract_complete_records(
        make_df(spark, "path string, content string", zip(cases, cases))
    )
    expected = [
        (text, position) for text, positions in cases.items() for position in positions
    ]
    assert_same_rows(salvaged_df.drop("record"), expected)


def test_salvage_processes_every_invalid_file(spark, data_dir):
    matching_rows = (
        row
        for row in read_rows(data_dir, "landing_files")
        if row["path"].endswith(SUFFIX)
    )
    validation_results = {
        row["path"]: plain.validate_file(row["content"]) for row in matching_rows
    }
    expected = [
        (path, verdict)
        for path, (verdict, records) in validation_results.items()
        if records is None
    ]
    result = salvage_broken_files(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in result], expected)
    for row in result:
        assert 0 <= row.salvaged_share <= 1
        assert (row.salvaged_share > 0) == (row.salvaged_records > 0)
