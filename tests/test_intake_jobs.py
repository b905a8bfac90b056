"""Test the JSON ingestion jobs against the pure-Python reference implementation."""

from collections import Counter, defaultdict

from driftload.plans.flattening.files import flatten_any_json
from driftload.plans.intake.files import quarantine_bad_files
from driftload.plans.intake.readers import (
    expand_json_column,
    land_typed_records,
    read_json_lines,
    rescue_undeclared_values,
)
from driftload.plans.intake.records import validate_records
from driftload.sources.store import Table
from driftload.sources.warehouse import Warehouse
from tests.support import plain
from tests.support.awkward import SUFFIX
from tests.support.tables import assert_same_rows, read_rows

NUMERIC_TYPES = ("integer", "float")


def only(value, *allowed_kinds):
    return value if plain.kind(value) in allowed_kinds else None


def number(value):
    return float(value) if plain.kind(value) in NUMERIC_TYPES else None


def text(value):
    return plain.as_text(only(value, "string", "boolean"))


def length(value):
    return len(value) if isinstance(value, list) else None


def test_bad_files_are_quarantined_unchanged(spark, data_dir, tmp_path):
    verdicts, quarantined = [], []
    for path, modified_at, content in map(
        dict.values, read_rows(data_dir, "landing_files")
    ):
        verdict, records = (
            plain.validate_file(content) if path.endswith(SUFFIX) else ("ignored", None)
        )
        verdicts.append((path, verdict, length(records)))
        if records is None and verdict != "ignored":
            quarantined.append((path, modified_at, content, verdict))
    assert_same_rows(quarantine_bad_files(spark, data_dir, str(tmp_path)), verdicts)
    assert_same_rows(Table(spark, f"{tmp_path}/quarantined_files").read(), quarantined)


def test_typed_records_keep_fields_matching_schema(spark, data_dir, tmp_path):
    expected = [
        (
            file.path,
            record_no,
            plain.as_text(record.get("id")),
            plain.as_text(record.get("name")),
            only(record.get("isDeleted"), "boolean"),
            plain.as_text(record.get("email")),
            plain.as_text(plain.get(record, "attributes", "position")),
            plain.as_text(plain.get(record, "attributes", "joinedOn")),
            number(plain.get(record, "attributes", "satisfactionScore")),
            only(plain.get(record, "attributes", "teamSize"), "integer"),
            plain.as_text(plain.get(record, "address", "city")),
            plain.as_text(plain.get(record, "address", "zip")),
            length(record.get("salaryValues")),
        )
        for file in plain.read_valid_files(data_dir)
        for record_no, record in enumerate(file.records, 1)
    ]
    table = Table(spark, str(tmp_path))
    files_df = Warehouse(spark, data_dir).landed_files(SUFFIX)
    assert_same_rows(land_typed_records(files_df, table), expected)
    assert dict(table.read().dtypes)["salaryValues"].startswith("array<struct<")


def test_malformed_json_line_does_not_affect_other_lines(spark, data_dir):
    expected = []
    for path, _, content in map(dict.values, read_rows(data_dir, "landing_files")):
        for line_no, line in enumerate(
            content.split("\n") if path.endswith(".jsonl") else [], 1
        ):
            if (record := plain.parse_single_object(line)) is not None:
                string_values = (
                    only(record.get(key), "string") for key in ("id", "name")
                )
                salary_count = length(record.get("salaryValues"))
                expected.append(
                    (path, line_no, "ok", *string_values, salary_count, None)
                )
            elif line.strip(" \t\r"):
                expected.append(
                    (path, line_no, "bad", None, None, None, line.removesuffix("\r"))
                )
    assert_same_rows(read_json_lines(spark, data_dir), expected)


def test_undeclared_and_mistyped_values_are_rescued(spark, data_dir, tmp_path):
    string_fields = """id name email phone address.street address.city address.state address.zip
        attributes.position attributes.joinedOn salaryValues[].type salaryValues[].currency"""
    declared_kinds = dict.fromkeys(string_fields.split(), ["string"]) | {
        "isDeleted": ["boolean"],
        "attributes.satisfactionScore": NUMERIC_TYPES,
        "attributes.performanceScore": NUMERIC_TYPES,
        "attributes.teamSize": ["integer"],
        "salaryValues[].value": ["integer"],
    }
    expected_counts = Counter(
        (
            file.path,
            record_no,
            field,
            "wrong_type" if field in declared_kinds else "undeclared",
        )
        for file in plain.read_valid_files(data_dir)
        for record_no, record in enumerate(file.records, 1)
        for field, kind in (
            (plain.field(path), plain.kind(v)) for path, v in plain.walk(record)
        )
        if kind in plain.SCALAR_TYPES and kind not in declared_kinds.get(field, ())
    )
    result_df = rescue_undeclared_values(spark, data_dir, str(tmp_path))
    assert_same_rows(
        result_df, [(*key, count) for key, count in expected_counts.items()]
    )
    rescued_df = Table(spark, f"{tmp_path}/rescued_values").read()
    assert rescued_df.where("value IS NOT NULL").count() == expected_counts.total()


def test_expands_json_column_with_inferred_types(spark, data_dir):
    properties, kinds_by_key = [], defaultdict(set)
    for event in read_rows(data_dir, "events"):
        for key, value in (plain.parse_single_object(event["props"]) or {}).items():
            if value is not None:
                properties.append((event["event_id"], key, value))
                kinds_by_key[key].add(plain.kind(value))
    spark_types = {
        "integer": "bigint",
        "float": "double",
        "float integer": "double",
        "boolean": "boolean",
        "object": "struct",
        "array": "array",
    }
    expected = [
        (
            event_id,
            key,
            spark_types.get(" ".join(sorted(kinds_by_key[key])), "string"),
            number(v),
            text(v),
        )
        for event_id, key, v in properties
    ]
    assert_same_rows(expand_json_column(spark, data_dir), expected)


def test_flatten_emits_json_pointer_for_every_leaf(spark, data_dir):
    expected = [
        (
            file.path,
            record_no,
            "".join(
                "/" + str(segment).replace("~", "~0").replace("/", "~1")
                for segment in path
            ),
            "number" if plain.kind(value) in NUMERIC_TYPES else plain.kind(value),
            text(value),
            number(value),
        )
        for file in plain.read_valid_files(data_dir)
        for record_no, record in enumerate(file.records, 1)
        for path, value in plain.walk(record)
        if not (isinstance(value, dict | list) and value)
    ]
    assert_same_rows(flatten_any_json(spark, data_dir), expected)


def test_every_record_is_either_accepted_or_rejected(spark, awkward_dir, tmp_path):
    violations_df = validate_records(spark, awkward_dir, str(tmp_path))
    accepted_df = Table(spark, f"{tmp_path}/accepted_records").read()
    rejected_df = Table(spark, f"{tmp_path}/rejected_records").read()
    records_df = Warehouse(spark, awkward_dir).read("employee_records")
    assert_same_rows(accepted_df.union(rejected_df.drop("rules")), records_df)
    assert_same_rows(
        rejected_df.select("record_id"), violations_df.select("record_id").distinct()
    )
