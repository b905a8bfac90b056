"""Test the schema jobs against a plain Python implementation of schema inference."""

from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise

import pytest

from driftload.plans.calendar import RUN_TIME
from driftload.plans.schemas import changes, fields
from driftload.sources.store import Table
from driftload.streaming.landing import stream_schema_catalog
from tests.support import plain
from tests.support.awkward import SUFFIX, TIMES
from tests.support.tables import add_rows, assert_same_rows, read_rows


@pytest.fixture
def files(data_dir) -> list[plain.ValidFile]:
    """Return the valid landing files that contain at least one record."""
    return [file for file in plain.read_valid_files(data_dir) if file.records]


def group_by(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def group_by_folder(files) -> dict:
    return group_by(files, lambda file: file.path.rpartition("/")[0])


def write_landing_files(data_dir, *contents: str) -> str:
    rows = [
        {"path": f"{n:05d}{SUFFIX}", "modified_at": TIMES[0], "content": content}
        for n, content in enumerate(contents)
    ]
    add_rows(data_dir, "landing_files", rows)
    return str(data_dir)


def test_history_matches_sequential_file_processing(spark, data_dir, files):
    expected = plain.extend_history(
        read_rows(data_dir, "schema_history"), files, RUN_TIME
    )
    assert_same_rows(changes.record_schema_versions(spark, data_dir), expected)


def test_history_is_created_and_records_reverted_schema(spark, tmp_path):
    data_dir = write_landing_files(
        tmp_path, '{"a": 1}', '{"a": 2}', "{", '{"b": 1}', "[]", '{"a": 3}'
    )
    history_df = changes.record_schema_versions(spark, data_dir).select("id", "schema")
    schema_a = "struct<a:bigint>"
    schema_b = "struct<b:bigint>"
    assert_same_rows(history_df, [(1, schema_a), (2, schema_b), (3, schema_a)])


def test_history_per_folder(spark, data_dir, files):
    expected = []
    for folder, group in group_by_folder(files).items():
        runs = groupby(group, lambda file: plain.fingerprint(file.records))
        for version_no, (fingerprint, run) in enumerate(runs, 1):
            paths = [file.path for file in run]
            expected.append((folder, version_no, fingerprint, paths[0], len(paths)))
    assert_same_rows(changes.schema_history_per_folder(spark, data_dir), expected)


def test_drift_report(spark, data_dir, files):
    expected = []
    for group in group_by_folder(files).values():
        for previous_file, file in pairwise(group):
            old_schema, new_schema = plain.leaves(previous_file.records), plain.leaves(
                file.records
            )
            for name in {name for name, _ in old_schema.items() ^ new_schema.items()}:
                old_type = old_schema.get(name)
                new_type = new_schema.get(name)
                change = (
                    "added"
                    if old_type is None
                    else "removed" if new_type is None else "type_changed"
                )
                expected.append(
                    (file.path, name, previous_file.path, change, old_type, new_type)
                )
    assert_same_rows(changes.schema_drift_report(spark, data_dir), expected)


def test_column_evolution(spark, data_dir, files):
    occurrences = [
        (name, t, f) for f in files for name, t in plain.leaves(f.records).items()
    ]
    expected = []
    for name, group in group_by(occurrences, lambda occurrence: occurrence[0]).items():
        first = group[0][2]
        last = group[-1][2]
        types = sorted({t for _, t, _ in group})
        first_and_last_seen = (
            first.path,
            first.modified_at,
            last.path,
            last.modified_at,
        )
        expected.append((name, len(group), *first_and_last_seen, ",".join(types)))
    assert_same_rows(changes.column_evolution(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("recorded", "baseline"),
    [
        (
            "struct<id:string,x y.z:string,salaryValues:array<struct<value:bigint>>,e:struct<>>",
            {"id": "string", "x y.z": "string", "salaryValues[].value": "bigint"},
        ),
        ("struct<ab:bigint,id:string>", {"ab": "bigint", "id": "string"}),
        ("struct<id:string", {}),
        (None, {}),
    ],
)
def test_schema_compatibility_check(spark, awkward_dir, tmp_path, recorded, baseline):
    add_rows(tmp_path, "landing_files", read_rows(awkward_dir, "landing_files"))
    history_rows = [
        {"id": 9, "schema": recorded},
        {"id": 2, "schema": "struct<old:string>"},
    ]
    add_rows(tmp_path, "schema_history", history_rows if recorded else [])
    expected, expected_breaking = [], []
    for file in (file for file in plain.read_valid_files(awkward_dir) if file.records):
        schema = plain.leaves(file.records)
        type_changes = [
            name for name in schema if baseline.get(name, schema[name]) != schema[name]
        ]
        breaking_fields = [
            n for n in type_changes if {schema[n], baseline[n]} != {"bigint", "double"}
        ]
        breaking_fields += {"id"} - schema.keys()
        counts = (
            len(schema.keys() - baseline),
            len(baseline.keys() - schema),
            len(type_changes),
        )
        status = (
            "breaking" if breaking_fields else "compatible" if any(counts) else "same"
        )
        expected.append((file.path, *counts, status))
        expected_breaking += [(file.path, name) for name in breaking_fields]
    result = changes.check_schema_compatibility(spark, str(tmp_path), f"{tmp_path}/out")
    assert_same_rows(result, expected)
    breaking_df = Table(spark, f"{tmp_path}/out/breaking_fields").read()
    assert_same_rows(breaking_df.select("path", "field"), expected_breaking)


def test_field_profile(spark, data_dir, files):
    occurrences = defaultdict(list)
    for file in files:
        for record_no, record in enumerate(file.records):
            for field_path, value in plain.walk(record):
                occurrences[plain.field(field_path), plain.kind(value)].append(
                    (file.path, record_no)
                )
    expected = [
        (*key, len(locs), len(set(locs)), len(dict(locs)))
        for key, locs in occurrences.items()
    ]
    assert_same_rows(fields.json_field_profile(spark, data_dir), expected)


def test_rename_candidates(spark, data_dir, files):
    files_by_field = defaultdict(set)
    for file in files:
        for name in plain.used_fields(file.records):
            files_by_field[name].add(file.path)
    expected = [
        (
            a,
            b,
            distance,
            len(files_by_field[a]),
            len(files_by_field[b]),
            len(files_by_field[a] & files_by_field[b]),
        )
        for a, b in combinations(sorted(files_by_field), 2)
        if (distance := plain.edit_distance(a.lower(), b.lower())) <= 2
    ]
    assert_same_rows(fields.field_rename_candidates(spark, data_dir), expected)


def test_sampled_inference_is_exact_for_small_backlog(spark, data_dir):
    valid_files = plain.read_valid_files(data_dir)
    file_counts = Counter(
        name for file in valid_files for name in plain.used_fields(file.records)
    )
    expected = [(name, count / len(valid_files)) for name, count in file_counts.items()]
    assert_same_rows(fields.sampled_schema_inference(spark, data_dir), expected)


def test_sampled_inference_is_within_tolerance_for_large_mostly_malformed_backlog(
    spark, tmp_path
):
    valid_json = (
        ['{"a": 1, "rare": 1}'] + ['{"a": 1}'] * 24 + ['{"b": 1, "none": null}'] * 25
    )
    data_dir = write_landing_files(tmp_path, *(valid_json + ["{"] * 100) * 1000)
    frequencies = dict(fields.sampled_schema_inference(spark, data_dir).collect())
    assert frequencies == pytest.approx({"a": 0.5, "b": 0.5, "rare": 0.02}, abs=0.03)
    assert frequencies["a"] != 0.5
    assert frequencies == dict(
        fields.sampled_schema_inference(spark, data_dir).collect()
    )


def test_schema_families(spark, data_dir, files):
    files_by_schema = group_by(files, lambda file: plain.used_fields(file.records))
    files_by_schema.pop(frozenset(), None)
    edges = [(a, b) for a, b in combinations(files_by_schema, 2) if len(a ^ b) == 1]
    expected = []
    for schema, family in plain.connected_components(files_by_schema, edges).items():
        paths = [file.path for member in family for file in files_by_schema[member]]
        expected += [
            (file.path, min(paths), len(paths), len(family))
            for file in files_by_schema[schema]
        ]
    assert_same_rows(fields.group_schema_families(spark, data_dir), expected)


def test_schema_catalog(spark, data_dir, files):
    expected = [
        (
            fingerprint,
            len(plain.leaves(g[0].records)),
            len(g),
            g[0].modified_at,
            g[-1].modified_at,
        )
        for fingerprint, g in group_by(
            files, lambda file: plain.fingerprint(file.records)
        ).items()
    ]
    assert_same_rows(stream_schema_catalog(spark, data_dir), expected)
