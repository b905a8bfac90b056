"""Approximate reports built on bounded-size sketches, which avoid shuffling the raw values."""

import math
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    lower,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
    trunc,
    upper,
    when,
    xxhash64,
)

from driftload.functions.expressions import quoted
from driftload.sources.warehouse import Warehouse
from driftload.staff import pay_line_count

# 2**14 registers give a relative standard error of 0.8%, in about 8 KB.
_DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256

_HOT_KEY_COLUMNS = ("id", "file_name")


def approx_distinct_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the weekly and cumulative number of distinct employee IDs received.

    Writes one HLL sketch per week to ``weekly_id_sketches`` for use by ``distinct_ids_between``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    week = trunc(col("arrived_at").cast("date"), "week")
    sketches_df = (
        warehouse.read("employee_records")
        .select(week.alias("week_start"), _merge_group(), "id")
        .groupBy("week_start", "merge_group")
        .agg(count("*").alias("records"), _distinct_sketch(col("id")).alias("ids"))
        .groupBy("week_start")
        .agg(F.sum("records").alias("record_count"), hll_union_agg("ids").alias("ids"))
    )
    # An unpartitioned window is safe here because there is only one row per week.
    cumulative_sketch = hll_union_agg("ids").over(Window.orderBy("week_start"))
    return warehouse.publish("weekly_id_sketches", sketches_df).select(
        "week_start",
        "record_count",
        _estimate_distinct_count(col("ids")).alias("week_ids"),
        _estimate_distinct_count(cumulative_sketch).alias("ids_so_far"),
    )


def distinct_ids_between(
    sketches_df: DataFrame, first_week: date, last_week: date
) -> int:
    """Estimate the distinct employee count for an inclusive range of weeks from their sketches."""
    weeks_df = sketches_df.where(col("week_start").between(first_week, last_week))
    return weeks_df.agg(_estimate_distinct_count(hll_union_agg("ids"))).first()[0]


def approx_pay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and approximate p50, p90 and p99 of pay per currency and pay type."""
    quantiles = percentile_approx("value", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        Warehouse(spark, data_dir)
        .read("employee_records")
        .select(inline("salaryvalues"))
        .dropna(subset=["currency", "type", "value"])
        .groupBy(upper("currency").alias("currency"), lower("type").alias("type"))
        .agg(
            count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *(quantiles[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])),
        )
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Return the IDs and file names with at least ``share`` of all flattened rows, with row counts.

    The first pass sums row counts into a fixed number of hash buckets. A hot key always falls in a
    hot bucket, so the second pass aggregates only those buckets and never shuffles the long tail.
    """
    weights_df = (
        Warehouse(spark, data_dir)
        .read("employee_records")
        .withColumn("weight", pay_line_count())
        .where("weight > 0")
        .unpivot("weight", list(_HOT_KEY_COLUMNS), "key_column", "key_value")
        .withColumn(
            "bucket", pmod(xxhash64("key_column", "key_value"), lit(int(32 / share)))
        )
    )
    # Collect the grand total plus the maximum number of buckets that could reach the threshold.
    buckets_df = weights_df.rollup("bucket").agg(F.sum("weight").alias("weight"))
    top_buckets = dict(
        buckets_df.orderBy(desc("weight")).take(2 + int(len(_HOT_KEY_COLUMNS) / share))
    )
    total_rows = top_buckets.pop(None, 0) // len(_HOT_KEY_COLUMNS)
    threshold = math.ceil(Fraction(str(share)) * total_rows)
    hot_buckets = [
        bucket for bucket, weight in top_buckets.items() if weight >= threshold
    ]
    return (
        weights_df.where(col("bucket").isin(hot_buckets) & isnotnull("key_value"))
        .groupBy("key_column", "key_value")
        .agg(F.sum("weight").alias("flat_rows"))
        .where(col("flat_rows") >= threshold)
        .withColumn("total_rows", lit(total_rows).cast("bigint"))
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count and approximate distinct count of each ``employees`` column."""
    employees_df = Warehouse(spark, data_dir).read("employees")
    columns = dict(enumerate(employees_df.columns))
    partial_stats_df = (
        employees_df.select("*", _merge_group())
        .groupBy("merge_group")
        .agg(
            count("*").alias("rows"),
            *(count(quoted(name)).alias(f"filled_{i}") for i, name in columns.items()),
            *(
                _distinct_sketch(quoted(name)).alias(f"sketch_{i}")
                for i, name in columns.items()
            ),
        )
    )
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            expr("nvl(sum(rows), 0) AS row_count"),
            expr(f"nvl(sum(rows - filled_{i}), 0) AS null_count"),
            _estimate_distinct_count(hll_union_agg(f"sketch_{i}")).alias(
                "distinct_values"
            ),
        )
        for i, name in columns.items()
    )
    return partial_stats_df.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate cardinality after a self-union, as unmerged estimates depend on insertion order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def _merge_group() -> Column:
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def _distinct_sketch(column: Column) -> Column:
    """Build an HLL sketch, hashing first because it supports few types and skips empty strings."""
    return hll_sketch_agg(
        when(column.isNotNull(), xxhash64(column)), _DISTINCT_SKETCH_BITS
    )
