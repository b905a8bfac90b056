"""Test that writes to Parquet and database tables are atomic."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, raise_error, when
from driftload.sources.catalog import CatalogTable
from driftload.sources.keyed_table import KeyedTable
from driftload.sources.scratch import stage, workspace
from driftload.sources.store import Table
from tests.support.tables import assert_same_rows, make_df


def make_numbers_df(spark, *values: int) -> DataFrame:
    return make_df(spark, "n int", zip(values))


def with_injected_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame that raises an error when the row with n = 2 is evaluated."""
    return df.withColumn(
        "n", when(col("n") != 2, col("n")).otherwise(raise_error("no"))
    )


def test_reader_keeps_snapshot_when_table_is_replaced(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(make_numbers_df(spark, 1))
    snapshot_df = Table(spark, str(tmp_path)).read()
    table.replace(make_numbers_df(spark, 2))
    assert_same_rows(snapshot_df, [(1,)])
    assert_same_rows(Table(spark, str(tmp_path)).read(), [(2,)])


def test_uncommitted_write_is_not_visible(spark, tmp_path):
    writer = Table(spark, str(tmp_path))
    for value in (1, 2):
        writer.replace(make_numbers_df(spark, value))
    (uncommitted_dir,) = writer.snapshot().folders
    Path(uncommitted_dir, "_SUCCESS").unlink()
    reader = Table(spark, str(tmp_path))
    assert_same_rows(reader.read(), [(1,)])
    assert reader.superseded_folders() == [uncommitted_dir]


def test_append_with_same_label_replaces_previous_attempt(spark, tmp_path):
    for label, value in [("first", 1), ("second", 2), ("second", 3)]:
        Table(spark, str(tmp_path)).append(make_numbers_df(spark, value), label)
    table = Table(spark, str(tmp_path))
    assert_same_rows(table.read(), [(1,), (3,)])
    assert_same_rows(table.read_if_exists(without="second"), [(1,)])


def test_workspace_is_removed_on_exit(spark):
    with workspace(spark):
        (file,) = stage(make_numbers_df(spark, 1)).inputFiles()
        staging_dir = Path(file.removeprefix("file://")).parent
        assert staging_dir.exists()
    assert not staging_dir.exists()


def test_small_upserts_do_not_rewrite_keyed_table(spark, tmp_path):
    initial_df = spark.range(50_000).selectExpr("id", "hash(id) AS value")
    KeyedTable(spark, str(tmp_path), ["id"]).put(initial_df)
    upserts = [
        make_df(spark, "id bigint, value int", [(1, 1), (1, 2), (2, 1), (None, 1)]),
        make_df(spark, "id bigint, value string, more int", [(2, "n/a", 7)]),
        make_df(spark, "id bigint, value double", [(3, 0.5), (None, 3.0)]),
    ]
    for df in upserts:
        KeyedTable(spark, str(tmp_path), ["id"]).put(df)

    table = KeyedTable(spark, str(tmp_path), ["id"])
    assert len(list(tmp_path.glob("*.replace"))) == 1
    changed_df = (
        table.read()
        .where("id IS NULL OR id IN (1, 2, 3)")
        .select("id", "value", "more")
    )
    expected = [
        (1, "1", None),
        (1, "2", None),
        (2, "n/a", 7),
        (3, "0.5", None),
        (None, "3", None),
    ]
    assert_same_rows(changed_df, expected)
    assert table.read().count() == 50_002


@pytest.mark.parametrize("rewrite_share", [0.25, 100])
def test_upserts_apply_once_across_compaction_and_retries(
    spark, tmp_path, monkeypatch, rewrite_share
):
    monkeypatch.setattr("driftload.sources.keyed_table._REWRITE_SHARE", rewrite_share)
    monkeypatch.setattr("driftload.sources.keyed_table._MOST_PUTS", 2)
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.put(make_df(spark, "id int, puts int", [(0, 0), (1, 0), (2, 0)]))
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        label = f"batch-{batch_id}"
        previous_df = table.read_if_exists(without=label).where(
            col("id") == batch_id % 2
        )
        table.put(previous_df.withColumn("puts", col("puts") + 1), label)
    assert_same_rows(table.read(), [(0, 3), (1, 2), (2, 0)])


def test_catalog_view_reflects_schema_changes(spark, tmp_path):
    table = CatalogTable(Table(spark, f"{tmp_path}/a b"), "followed")
    table.replace(make_numbers_df(spark, 1, 2))
    assert_same_rows(spark.table("followed"), [(1,), (2,)])
    table.replace(table.read().selectExpr("string(n) AS n", "true AS more"))
    assert_same_rows(spark.table("followed"), [("1", True), ("2", True)])


def test_compaction_bounds_folder_count_across_appends(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("driftload.sources.store._FOLD", 3)
    table = Table(spark, str(tmp_path), keep_versions=0)
    for batch_id in range(30):
        if batch_id % 7 == 0:
            table.append(make_numbers_df(spark, -1), f"batch-{batch_id}")
        table.append(make_numbers_df(spark, batch_id), f"batch-{batch_id}")
        assert len(table.snapshot().folders) <= 8
    assert len(list(tmp_path.iterdir())) <= 8
    reader = Table(spark, str(tmp_path))
    assert_same_rows(reader.read(), zip(range(30)))
    assert_same_rows(reader.read_if_exists(without="batch-29"), zip(range(29)))


@pytest.mark.parametrize("keep_versions", [0, 2])
def test_retains_configured_number_of_old_versions(spark, tmp_path, keep_versions):
    table = Table(spark, str(tmp_path), keep_versions=keep_versions)
    for value in range(5):
        table.replace(make_numbers_df(spark, value))
    assert len(table.superseded_folders()) == keep_versions
    assert_same_rows(table.read(), [(4,)])
