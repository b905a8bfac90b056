"""Tests for column expressions, type widening and lossless casts."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from driftload.functions import paths, times
from driftload.functions.variants import kind_of, parse_strict
from driftload.functions.widening import cast_lossless, wider_type
from tests.support import plain
from tests.support.awkward import BROKEN_TEXTS
from tests.support.tables import make_df


def apply(spark, column_fn, inputs, input_type="string") -> dict:
    df = make_df(spark, f"value {input_type}", [(value,) for value in inputs])
    return dict(df.select("value", column_fn(col("value"))).collect())


def test_parses_date_from_file_name(spark):
    expected = {
        "20240229_x.json": date(2024, 2, 29),
        "15821010_x.json": date(1582, 10, 10),
        **dict.fromkeys(
            ["20250229_x", "20251301_x", "00000101_x", "2025011_x", "202501011_x"]
        ),
        **dict.fromkeys(["20250101.json", " 20250101_x", "٢٠٢٥٠١٠١_x", "", None]),
    }
    assert apply(spark, paths.file_date, expected) == expected


def test_sibling_path_replaces_only_last_directory(spark):
    expected = {
        "new/renew/new/new.json": "new/renew/done/new.json",
        "a/f": "done/f",
        "f": "done/f",
    }
    assert (
        apply(spark, lambda path: paths.to_sibling_path(path, "done"), expected)
        == expected
    )


def test_converts_timestamp_strings_to_utc(spark):
    expected = {
        "2021-03-01": datetime(2021, 3, 1),
        "2021-03-01T02:00:00+05:30": datetime(2021, 2, 28, 20, 30),
        "2021-03-14T02:30:00.25Z": datetime(2021, 3, 14, 2, 30),
        **dict.fromkeys(["2021-02-30", "2021-03-01T02:00:00", "01/03/2021", ""]),
    }
    assert apply(spark, times.utc_time, expected) == expected


def test_timestamp_literal_converts_aware_datetime_to_utc(spark):
    noon = datetime(2025, 1, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).select(times.timestamp_literal(noon)).first()[0] == datetime(
        2025, 1, 1, 10
    )


def test_strict_parsing_accepts_exactly_one_value(spark):
    def expected_kind(text: str) -> str | None:
        try:
            return plain.kind(plain.parse_strict_json(text))
        except ValueError:
            return None

    texts = [
        *BROKEN_TEXTS,
        "9.0",
        "1e2",
        str(2**63 - 1),
        str(2**63),
        "true",
        " {} \n",
        "1 2",
    ]
    kinds = apply(spark, lambda text: kind_of(parse_strict(text)), texts)
    assert kinds == {text: expected_kind(text) for text in texts}


@pytest.mark.parametrize(
    ("one", "other", "wider"),
    [
        ("int", "bigint", "bigint"),
        ("bigint", "double", "double"),
        ("boolean", "bigint", "string"),
        ("timestamp_ntz", "string", "string"),
        ("void", "boolean", "boolean"),
        ("array<bigint>", "array<double>", "array<double>"),
        ("struct<b:int>", "struct<a:date,b:string>", "struct<a:date,b:string>"),
        ("struct<a:int>", "array<int>", "string"),
    ],
)
def test_type_widening(spark, one, other, wider):
    one, other, wider = map(DataType.fromDDL, (one, other, wider))
    assert wider_type(one, other) == wider_type(other, one) == wider


@pytest.mark.parametrize(
    ("source", "target", "expected"),
    [
        ("string", "bigint", {" +007 ": 7, "4.0": None, "7\n": None, str(2**63): None}),
        ("string", "double", {"1e3": 1000.0, "NaN": None, "1d": None}),
        ("double", "bigint", {4.0: 4, 4.5: None, 2.0**63: None, -(2.0**63): -(2**63)}),
        ("bigint", "boolean", {0: False, 1: True, -1: None}),
        (
            "double",
            "string",
            {9.0: "9", 12345678.5: "12345678.5", 100.0: "100", 0.0: "0"},
        ),
    ],
)
def test_cast_lossless_converts_exactly_or_returns_null(
    spark, source, target, expected
):
    types = [DataType.fromDDL(source), DataType.fromDDL(target)]
    assert (
        apply(spark, lambda value: cast_lossless(value, *types), expected, source)
        == expected
    )
