"""Test how often a load scans its staged data. All files, valid or malformed, are synthetic."""

import pytest
from driftload.operators import skew
from driftload.operators.upsert import LatestDeliveries
from driftload.sources.store import Table
from tests.support.tables import assert_same_rows, make_df


def get_optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def count_parquet_scans(df) -> int:
    return sum(
        line.endswith("] parquet") for line in get_optimized_plan(df).splitlines()
    )


@pytest.fixture
def samples(monkeypatch, large_plans) -> list[tuple]:
    """Spy on ``skew.hot_keys``, recording the input DataFrame and result of each call."""
    calls, original_hot_keys = [], skew.hot_keys

    def spy_hot_keys(df, keys):
        calls.append((df, result := original_hot_keys(df, keys)))
        return result

    monkeypatch.setattr(skew, "hot_keys", spy_hot_keys)
    return calls


@pytest.mark.parametrize(
    ("delivered", "won", "untouched"),
    [
        ([("a", 1), (None, 1), ("a", 2), ("a", 2)], [("a", 2), ("a", 2)], ["b"]),
        (
            [("a", 1), (None, 1), (None, 2), (None, 2)],
            [("a", 1), (None, 2), (None, 2)],
            ["b"],
        ),
        ([("a", 2), (None, 2), ("b", None)], [("a", 2), (None, 2), ("b", None)], []),
        ([], [], ["a", "b", None]),
    ],
)
def test_each_merge_branch_scans_latest_deliveries_once(
    spark, delivered, won, untouched
):
    delivered = make_df(spark, "id string, day bigint", delivered)
    latest = LatestDeliveries(delivered, ["id"], ["day"], staged=True)
    unchanged_df = latest.untouched(
        make_df(spark, "id string", [("a",), ("b",), (None,)])
    )
    assert_same_rows(latest.winning(delivered), won)
    assert_same_rows(unchanged_df, zip(untouched))
    assert count_parquet_scans(unchanged_df) == 1
