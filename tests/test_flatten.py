"""Tests for schema-driven flattening of nested records."""

import pytest

from driftload.operators.flatten import flatten, split_arrays
from tests.support.tables import assert_same_rows, make_df


@pytest.fixture
def two_arrays(spark):
    rows = [
        ("full", [{"x": 1}, None], [{"y": 3}, {"y": 4}, {"y": 5}]),
        ("empty", [], [{"y": 6}]),
        ("null", None, None),
    ]
    return make_df(
        spark, "id string, p array<struct<x:int>>, q array<struct<y:int>>", rows
    )


def test_cross_joins_arrays_and_drops_records_with_empty_arrays(two_arrays):
    assert_same_rows(
        flatten(two_arrays), [("full", x, y) for x in (1, None) for y in (3, 4, 5)]
    )


def test_keep_empty_preserves_records_with_empty_or_null_arrays(two_arrays):
    flat_df = flatten(two_arrays, keep_empty=True).where("id != 'full'")
    assert_same_rows(flat_df, [("empty", None, 6), ("null", None, None)])


def test_zip_mode_emits_each_element_once(two_arrays):
    flat_df = flatten(two_arrays, arrays="zip", positions={"p": "place"})
    full_rows = [("full", 1, 1, 3), ("full", 2, None, 4), ("full", 3, None, 5)]
    assert_same_rows(flat_df, [*full_rows, ("empty", 1, None, 6)])


def test_flattens_all_levels_unless_max_depth_is_set(spark):
    schema = "s struct<array_size:int, inner:struct<z:int>, grid:array<array<int>>>"
    nested_df = make_df(
        spark, schema, [({"array_size": 1, "inner": {"z": 2}, "grid": [[3, 4], [5]]},)]
    )
    flat_df = flatten(nested_df)
    assert flat_df.columns == ["array_size", "z", "grid"]
    assert_same_rows(flat_df, [(1, 2, 3), (1, 2, 4), (1, 2, 5)])
    assert_same_rows(flatten(nested_df, max_depth=1), [(1, (2,), [[3, 4], [5]])])


def test_column_name_collisions_preserve_all_values(spark):
    schema = (
        "name int, boss_name int, boss struct<Name:int>, `a.b` array<struct<`a.b`:int>>"
    )
    nested_df = make_df(spark, schema, [(1, 2, {"Name": 3}, [{"a.b": 4}])])
    expected = {"name": 1, "boss_name": 2, "boss_Name_2": 3, "a.b": 4}
    assert flatten(nested_df).first().asDict() == expected
    with pytest.raises(ValueError, match="boss.Name"):
        flatten(nested_df, on_clash="fail")


def test_splits_nested_arrays_into_grandchild_tables(spark):
    teams = [{"title": "a", "members": ["x", "y"]}, {"title": "b", "members": None}]
    schema = "id int, teams array<struct<title:string, members:array<string>>>"
    parent_df, child_dfs = split_arrays(
        make_df(spark, schema, [(1, teams), (2, None)]), ["id"]
    )
    assert_same_rows(parent_df, [(1,), (2,)])
    assert_same_rows(child_dfs["teams"], [(1, 1, "a"), (1, 2, "b")])
    assert child_dfs["teams_members"].columns == [
        "id",
        "teams_no",
        "element_no",
        "members",
    ]
    assert_same_rows(child_dfs["teams_members"], [(1, 1, 1, "x"), (1, 1, 2, "y")])
