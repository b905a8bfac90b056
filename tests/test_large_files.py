"""Tests for files and batches too large for a single parsed value or a plan of typical width."""

import json
import random
import re

import pyarrow.parquet as pq
import pytest
from driftload.operators import documents
from driftload.operators.documents import json_lines, parse_documents
from driftload.operators.schemas import FileSchemas, inspect_files
from driftload.staff import LANDING_FILES_SCHEMA
from tests.support.tables import assert_same_rows, make_df

INSPECTION_COLUMNS = ("path", "verdict", "record_count", "shape")

# Synthetic edge cases for splitting JSON into chunks. Most are intentionally invalid.
TRICKY_TEXTS = [
    json.dumps(
        [{"id": "\\" * n + '"},{[', "Id": ["]", {"x": n / 2}]} for n in range(12)]
    ),
    json.dumps([{"id": "a"}] * 9 + [{"ID": 1}] * 9, indent=30),
    json.dumps([{"id": "a"}] * 9 + ["{}"]),
    json.dumps([{"id": "a"}] * 9 + [[{}]]),
    json.dumps({f"key{n}": [{}, {}] for n in range(20)}),
    '[{"id": "a"},' + " " * 200 + "]",
    "[" + " " * 200 + ',{"id": "a"}]',
    "[" + " " * 200 + "]",
    '[{"id": "a"}]' + " " * 100 + '[{"id": "b"}, {"id": "c"}]',
    '[{"id": "a"},' + " " * 100 + '{"id": "b", "id": "c"}]',
    '[{"id": "a"},' + " " * 100 + '{"id": "b"]}',
]


def json_with_long_number(num_digits: int) -> str:
    return '{"id": "a", "n": ' + "7" * num_digits + "}"


def json_with_long_key(key_length: int) -> str:
    return '{"id": "a", "' + "k" * key_length + '" : 1}'


def json_with_nesting(depth: int) -> str:
    return '{"in": ' * depth + "1" + "}" * depth


def make_landing_df(spark, files: list[dict]):
    return make_df(spark, LANDING_FILES_SCHEMA, [tuple(row.values()) for row in files])


def test_infers_schema_for_content_over_128_mib(spark):
    record_expr = """'{"id": 1, "name": "' || repeat('x', 20000) || '"},'"""
    content_expr = f"""'[' || repeat({record_expr}, 7000 + int(id)) || '{{"id": 0.5}}]' AS content"""
    files_df = spark.range(1).selectExpr(
        "'large' AS path", "localtimestamp() AS modified_at", content_expr
    )
    inspected_df = inspect_files(files_df)
    assert_same_rows(inspected_df.select("verdict", "record_count"), [("ok", 7_001)])
    leaves_df = FileSchemas(inspected_df).leaves().drop("route")
    assert_same_rows(leaves_df, [("id", "double"), ("name", "string")])


@pytest.mark.parametrize("read", [parse_documents, json_lines])
def test_oversized_value_error_includes_file_path(spark, read):
    content_expr = (
        """'{"name": "' || repeat('x', 21000000 + int(id)) || '"}' AS content"""
    )
    with pytest.raises(
        Exception, match="some/path holds a single JSON value that is too large"
    ):
        read(spark.range(1).selectExpr("'some/path' AS path", content_expr)).collect()


@pytest.mark.parametrize("parsed_whole", [documents.PARSED_WHOLE, 60_000])
def test_valid_json_exceeding_parser_limits_is_not_malformed(
    spark, monkeypatch, parsed_whole
):
    monkeypatch.setattr(documents, "PARSED_WHOLE", parsed_whole)
    oversized = [
        json_with_long_number(1_001),
        json_with_long_key(50_001),
        json_with_nesting(1_000),
    ]
    # Intentionally malformed: truncated, followed by a comment, or only seeming to exceed a limit.
    malformed = [text[:-1] for text in oversized[:2]] + [
        f"{text} // note" for text in oversized[:2]
    ]
    malformed += [f'{{"id": "{filler * 51_000}",}}' for filler in "7[k"]
    within_limits = [
        json_with_long_number(1_000),
        json_with_long_key(50_000),
        json_with_nesting(300),
    ]
    by_verdict = {"too_large": oversized, "malformed": malformed, "ok": within_limits}
    rows = [
        (name, text + " " * 60_000)
        for name, texts in by_verdict.items()
        for text in texts
    ]
    files_df = spark.createDataFrame(rows, "path string, content string")
    verdicts = (
        parse_documents(files_df, report_too_large=True).select("verdict").collect()
    )
    assert [row.verdict for row in verdicts] == [name for name, _ in rows]


@pytest.mark.parametrize("read", [parse_documents, json_lines])
def test_excessive_nesting_raises_with_file_path_unless_truncated(spark, read):
    def make_files_df(text: str):
        return spark.createDataFrame(
            [("some/path", text)], "path string, content string"
        )

    assert len(read(make_files_df(json_with_nesting(5_000)[:-1])).collect()) == 1
    with pytest.raises(
        Exception, match="some/path holds a single JSON value that is too large"
    ):
        read(make_files_df(json_with_nesting(5_000))).collect()
