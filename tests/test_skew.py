"""Test the skew-handling operators against their unoptimized equivalents."""

import random
import string
from itertools import combinations, pairwise
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    expr,
    last,
    spark_partition_id,
    zeroifnull,
)

from driftload.operators import ordered, similar_names
from driftload.operators.components import component_roots
from driftload.operators.similar_names import (
    generate_candidate_pairs,
    find_similar_pairs,
)
from driftload.operators.skew import join_lookup
from driftload.sources.scratch import workspace
from tests.support import plain
from tests.support.tables import assert_same_rows, make_df

pytestmark = pytest.mark.usefixtures("large_plans")

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame where half the rows share one key and a quarter have a null key."""
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 50 WHEN id % 4 = 1 THEN id % 101 END AS key",
        "if(id % 3 = 0 OR id BETWEEN 5000 AND 20000, NULL, hash(id) % 100) AS value",
    )


def largest_partition_share(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, how, match_nulls):
    lookup_df = make_df(
        spark, "key int, tag string", [(50, "a"), (50, "b"), (None, "c"), (1, "d")]
    )
    join_condition = expr("key <=> other" if match_nulls else "key = other")
    expected = skewed.join(lookup_df.toDF("other", "tag"), join_condition, how).drop(
        "other"
    )
    joined_df = join_lookup(skewed, lookup_df, ["key"], how, match_nulls)
    assert_same_rows(joined_df.select(expected.columns), expected)


@pytest.mark.parametrize("bits", [8, 2**26])
@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_prefilter_preserves_join_result_at_any_saturation(
    spark, skewed, monkeypatch, how, bits
):
    monkeypatch.setattr("driftload.operators.skew._SIEVE_BITS", bits)
    lookup_df = make_df(spark, "key long", [(None,), *zip(range(0, 101, 2))])
    expected = skewed.join(lookup_df.toDF("other"), expr("key <=> other"), how).drop(
        "other"
    )
    joined_df = join_lookup(
        skewed, lookup_df, ["key"], how, match_nulls=True, sift=True
    )
    assert_same_rows(joined_df.select(expected.columns), expected)


@pytest.mark.parametrize(
    "keys",
    [("1", "1L"), ("0D", "-0D"), ("'a' COLLATE UTF8_LCASE", "'A' COLLATE UTF8_LCASE")],
)
def test_prefilter_keeps_equal_keys_with_different_representations(spark, keys):
    df, lookup_df = (spark.sql(f"SELECT explode(array({key})) AS key") for key in keys)
    assert join_lookup(df, lookup_df, ["key"], "left_semi", sift=True).count() == 1


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(101).selectExpr("id AS key", "id AS tag")
    assert largest_partition_share(skewed.join(lookup_df, "key", "left")) >= 0.5
    assert (
        largest_partition_share(join_lookup(skewed, lookup_df, ["key"], "left")) < 0.35
    )


@pytest.mark.parametrize("within", [[], ["key"]])
def test_sliced_windows_match_native_windows(skewed, within):
    window = Window.partitionBy(*within)
    preceding = window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    following = window.orderBy(desc("id")).rowsBetween(Window.unboundedPreceding, -1)
    expected = skewed.select(
        "*",
        zeroifnull(F.sum("value").over(preceding)),
        F.max("value").over(preceding),
        F.min("value").over(preceding),
        last("value", ignorenulls=True).over(preceding),
        last("value", ignorenulls=True).over(following),
    )
    expected = expected.where("id % 7 > 0").select("*", count("*").over(preceding))
    sliced = ordered.order_rows(skewed, ["id"], within).add(
        total=ordered.sum_before("value"),
        greatest=ordered.max_before("value"),
        least=ordered.min_before("value"),
        previous=ordered.last_before("value"),
        following=ordered.first_after("value"),
    )
    sliced = sliced.where(expr("id % 7 > 0")).add(earlier=ordered.count_before())
    assert_same_rows(sliced.rows, expected)


def test_connected_components_of_chain_star_and_random_edges(spark):
    rng = random.Random(0)
    chain = rng.sample(range(100), 100)
    edges = [*pairwise(chain), *((199, n) for n in range(100, 199)), (500, 500)]
    edges += [tuple(rng.sample(range(200, 300), 2)) for _ in range(50)]
    components = plain.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        (node, min(group)) for node, group in components.items() if node != min(group)
    ]
    assert_same_rows(component_roots(make_df(spark, "a int, b int", edges)), expected)


def test_similar_pairs_match_brute_force_comparison(spark):
    rng = random.Random(0)
    names = {""}
    for length in (1, 3, 8, 17, 40, 90):
        name = "".join(rng.choices("abcA.é", k=length))
        for _ in range(25):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos]
                + rng.choice(["", "a", "B", "😀"])
                + name[pos + rng.randrange(2) :]
            )
            names.add(name)
    expected = [
        (left, right, distance)
        for left, right in combinations(sorted(names), 2)
        if abs(len(left) - len(right)) <= 2
        and (distance := plain.edit_distance(left.lower(), right.lower())) <= 2
    ]
    assert_same_rows(
        find_similar_pairs(make_df(spark, "name string", zip(names))), expected
    )


@pytest.mark.parametrize("prefix_length", [90, 400])
def test_candidate_count_is_bounded_with_long_common_prefix(spark, prefix_length):
    rng = random.Random(1)
    prefix = ("attributes.site_made_" * 20)[:prefix_length]
    suffixes = {"".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(400)}
    suffixes |= {suffix[2:] for suffix in sorted(suffixes)[:5]} | {
        "abcdef",
        "xabcdez",
        "aBcdeg",
    }
    expected = [
        (prefix + left, prefix + right, distance)
        for left, right in combinations(sorted(suffixes), 2)
        if (distance := plain.edit_distance(left.lower(), right.lower())) <= 2
    ]
    names_df = make_df(
        spark, "name string", [(prefix + suffix,) for suffix in suffixes]
    )
    assert_same_rows(find_similar_pairs(names_df), expected)
    assert generate_candidate_pairs(
        names_df
    ).distinct().count() < similar_names._MAX_BLOCK_SIZE * len(suffixes)


def test_component_roots_cleans_up_intermediate_staging_data(spark):
    with workspace(spark):
        roots_df = component_roots(make_df(spark, "a int, b int", pairwise(range(20))))
        result_dir = Path(roots_df.inputFiles()[0].removeprefix("file://")).parent
        assert list(result_dir.parent.iterdir()) == [result_dir]
