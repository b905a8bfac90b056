"""Test approximate reports against exact values, and reports without SQL against plain Python."""

import json
import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pytest

from driftload.plans.flattening.tables import export_nested_json
from driftload.plans.reports import sketches
from driftload.plans.reports.identities import link_duplicate_identities
from driftload.sources.store import Table
from tests.support import plain
from tests.support.awkward import TIMES
from tests.support.tables import SCHEMAS, add_rows, assert_same_rows, read_rows


@pytest.fixture
def records(data_dir) -> list[dict]:
    return read_rows(data_dir, "employee_records")


def approx_distinct_count(values):
    """Return the distinct non-null count with a tolerance of 5% or 2, whichever is larger."""
    distinct = {repr(value) for value in values if value is not None}
    return pytest.approx(len(distinct), rel=0.05, abs=2)


def test_weekly_distinct_ids(spark, data_dir, records, tmp_path):
    ids_by_week = defaultdict(list)
    for record in records:
        day = record["arrived_at"].date()
        ids_by_week[day - timedelta(days=day.weekday())].append(record["id"])

    def ids_between(start, end) -> list:
        return [
            key
            for week, ids in ids_by_week.items()
            if start <= week <= end
            for key in ids
        ]

    result = sketches.approx_distinct_ids(spark, data_dir, str(tmp_path))
    assert sorted(map(tuple, result.collect())) == [
        (
            week,
            len(ids),
            approx_distinct_count(ids),
            approx_distinct_count(ids_between(min(ids_by_week), week)),
        )
        for week, ids in sorted(ids_by_week.items())
    ]
    if ids_by_week:
        sketches_df = Table(spark, f"{tmp_path}/weekly_id_sketches").read()
        week_range = (sorted(ids_by_week)[1], sorted(ids_by_week)[-2])
        assert sketches.distinct_ids_between(
            sketches_df, *week_range
        ) == approx_distinct_count(ids_between(*week_range))


def test_distinct_estimates_ignore_duplicates_and_record_order(spark, tmp_path):
    records = [
        {"id": str(number), "arrived_at": TIMES[number % 2]} for number in range(30_000)
    ]
    add_rows(tmp_path / "once", "employee_records", records)
    for batch in (records[::-1], records[::3], records[:100]):
        add_rows(tmp_path / "often", "employee_records", batch)
    left_df, right_df = (
        sketches.approx_distinct_ids(spark, str(path)) for path in tmp_path.iterdir()
    )
    assert_same_rows(left_df.drop("record_count"), right_df.drop("record_count"))


def test_pay_quantiles(spark, data_dir, records):
    groups = defaultdict(list)
    for line in (line for record in records for line in record["salaryvalues"] or []):
        if line and None not in line.values():
            groups[line["currency"].upper(), line["type"].lower()].append(line["value"])
    result = sketches.approx_pay_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(groups)
    for row in result:
        values = sorted(groups[row[:2]])
        assert row[2:5] == (len(values), values[0], values[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[5:], strict=True):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.005) * len(values)
            assert bisect_right(values, estimate) >= (quantile - 0.005) * len(values)


def test_hot_keys(spark, data_dir, records):
    total = sum(len(record["salaryvalues"] or []) for record in records)
    weights = Counter()
    for record in records:
        for column in ("id", "file_name"):
            weights[column, record[column]] += len(record["salaryvalues"] or [])
    expected = [
        (column, value, weight, total)
        for (column, value), weight in weights.items()
        if value is not None and weight * 1000 >= total
    ]
    assert_same_rows(sketches.approx_hot_keys(spark, data_dir), expected)


def test_column_profile(spark, data_dir):
    rows = read_rows(data_dir, "employees")
    columns = {name: [row[name] for row in rows] for name in SCHEMAS["employees"]}
    expected = [
        (name, len(rows), v.count(None), approx_distinct_count(v))
        for name, v in sorted(columns.items())
    ]
    assert (
        sorted(map(tuple, sketches.approx_column_profile(spark, data_dir).collect()))
        == expected
    )


def test_identities_are_linked_transitively_by_shared_contacts(
    spark, data_dir, records
):
    employees = [record for record in records if record["id"] is not None]
    first_id_by_contact, edges = {}, []
    for employee in employees:
        email = employee["email"] or ""
        digits = re.sub("[^0-9]", "", employee["phone"] or "")
        for contact, is_valid in [
            (email.lower().strip(" "), "@" in email),
            (digits, digits[6:]),
        ]:
            if is_valid:
                edges.append(
                    (
                        employee["id"],
                        first_id_by_contact.setdefault(contact, employee["id"]),
                    )
                )
    components = plain.connected_components(
        {employee["id"] for employee in employees}, edges
    )
    expected = [(key, min(group), len(group)) for key, group in components.items()]
    assert_same_rows(link_duplicate_identities(spark, data_dir), expected)


def test_nested_json_export_round_trips(spark, data_dir, tmp_path):
    columns = [name for name in SCHEMAS["employees"] if name != "load_timestamp"]
    # JSON does not support NaN or Infinity, so they are serialized as strings.
    non_finite = {"NaN": math.nan, "Infinity": math.inf}
    exported = export_nested_json(spark, data_dir, str(tmp_path)).collect()
    rows = []
    for file_name, _, _, line_count, document in exported:
        record = json.loads(document)
        assert None not in (value for _, value in plain.walk(record))
        assert len(record["salaryValues"]) == line_count
        shared_fields = (
            record | record.get("attributes", {}) | record.get("address", {})
        )
        for line in record["salaryValues"]:
            row = {key.lower(): value for key, value in (shared_fields | line).items()}
            values = map((row | {"file_name": file_name}).get, columns)
            rows.append([non_finite.get(value, value) for value in values])
    assert_same_rows(
        rows, [[row[c] for c in columns] for row in read_rows(data_dir, "employees")]
    )

    part_files = Path(tmp_path, "nested_json").glob("*/part-*")
    written = [
        line.decode() for file in part_files for line in file.read_bytes().splitlines()
    ]
    assert sorted(written) == sorted(row.document for row in exported)
