"""Test upserts and schema reconciliation between source and target."""

import random

import pytest

from driftload.operators.reconcile import coalesce_renamed_column, union_widened
from driftload.operators.upsert import compute_net_changes, patch, upsert
from tests.support.tables import assert_same_rows, make_df

ROW_SCHEMA = "id string, part int, delivery int, value int"


def random_rows(seed: int, batch_ids: range) -> list[tuple]:
    rng = random.Random(seed)
    ids = [None, "", "o'neil", *"abcdefghijkl"]
    return [
        (rng.choice(ids), rng.choice([None, 1, 2]), batch_id, rng.randrange(3))
        for batch_id in batch_ids
        for _ in range(rng.randrange(5, 15))
    ]


def merge_sequentially(
    target: list[tuple], source: list[tuple], num_key_cols: int, null_key_policy: str
) -> list:
    def get_key(row: tuple) -> tuple | None:
        return None if None in row[:num_key_cols] else row[:num_key_cols]

    for batch_id in sorted({row[2] for row in source}):
        batch_rows = [row for row in source if row[2] == batch_id]
        replaced_keys = set(map(get_key, batch_rows)) | {None}
        if null_key_policy == "keep":
            replaced_keys.remove(None)
        target = [
            row for row in target if get_key(row) not in replaced_keys
        ] + batch_rows
    return [row for row in target if get_key(row) or null_key_policy != "drop"]


@pytest.mark.parametrize("key", [["id"], ["id", "part"]])
@pytest.mark.parametrize("unkeyed", ["replace", "keep", "drop"])
def test_multi_batch_upsert_matches_sequential_upserts(spark, key, unkeyed):
    target_rows = random_rows(1, range(-3, 0))
    source_rows = random_rows(2, range(4))
    dfs = (make_df(spark, ROW_SCHEMA, rows) for rows in (target_rows, source_rows))
    merged_df = upsert(*dfs, key, ["delivery"], unkeyed).select(
        "id", "part", "delivery", "value"
    )
    assert_same_rows(
        merged_df, merge_sequentially(target_rows, source_rows, len(key), unkeyed)
    )


def test_upsert_is_idempotent(spark):
    target_df, source_df = (
        make_df(spark, ROW_SCHEMA, random_rows(seed, range(2))) for seed in (3, 4)
    )
    merged_df = upsert(target_df, source_df, ["id"])
    assert_same_rows(upsert(merged_df, source_df, ["id"]), merged_df)


def test_empty_source_leaves_target_unchanged(spark):
    target_df = make_df(spark, "id string", [("a",), (None,)])
    assert_same_rows(upsert(target_df, target_df.where("id = 'b'"), ["id"]), target_df)


def test_mismatched_key_types_are_compared_as_strings(spark):
    target_df = make_df(spark, "id bigint, value int", [(7, 1), (8, 1)])
    source_df = make_df(spark, "id string, value int", [("7", 2), ("x", 2)])
    assert_same_rows(
        upsert(target_df, source_df, ["id"]), [("7", 2), ("8", 1), ("x", 2)]
    )


def test_schema_reconciliation_preserves_values(spark):
    left_df = make_df(
        spark, "score bigint, Email string, boss struct<id:int>", [(9, "a", {"id": 1})]
    )
    right_df = make_df(
        spark,
        "score double, email boolean, boss string, new int",
        [(8.5, True, "x", 1)],
    )
    union_df = union_widened(left_df, right_df)
    assert union_df.columns == ["Email", "boss", "new", "score"]
    assert_same_rows(union_df, [("a", '{"id":1}', None, 9.0), ("true", "x", 1, 8.5)])
    with pytest.raises(TypeError, match="boss, email, score"):
        union_widened(left_df, right_df, on_conflict="fail")


def test_patch_ignores_nulls_and_is_idempotent(spark):
    target_df = make_df(
        spark, "id string, a int, b int", [("x", 1, 1), ("x", 1, 2), (None, 1, 1)]
    )
    updates = [
        ("x", 5, None, 1),
        ("x", None, None, 2),
        ("y", None, 7, 1),
        (None, 9, 9, 1),
    ]
    updates = make_df(spark, "id string, a int, b int, at int", updates)
    patched_df = patch(target_df, updates, ["id"], ["at"])
    assert patched_df.columns == ["a", "b", "id"]
    assert_same_rows(
        patched_df, [(5, 1, "x"), (5, 2, "x"), (1, 1, None), (None, 7, "y")]
    )
    assert_same_rows(patch(patched_df, updates, ["id"], ["at"]), patched_df)


def test_net_changes_count_duplicate_rows(spark):
    old_df = make_df(spark, "value int", [(1,), (1,), (1,), (None,), (2,)])
    new_df = make_df(spark, "value int", [(1,), (None,), (None,), (2,)])
    assert_same_rows(
        compute_net_changes(old_df, new_df), [(1, "delete", 2), (None, "insert", 1)]
    )


def test_coalesce_renamed_column_is_idempotent(spark):
    df = make_df(
        spark, "scoe bigint, score double", [(1, None), (1, 2.5), (None, None)]
    )
    coalesced_df = coalesce_renamed_column(df, "scoe", "score")
    assert_same_rows(coalesced_df, [(1.0,), (2.5,), (None,)])
    assert coalesce_renamed_column(coalesced_df, "scoe", "score") is coalesced_df
