"""Skew-aware joins that salt hot keys to preserve parallelism."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    conv,
    desc,
    explode,
    expr,
    floor,
    getbit,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    substring,
    xxhash64,
)

from driftload.operators.sizes import fits_broadcast, get_parallelism

_SAMPLE_FRACTION = 0.01
# Minimum occurrences in the sample for a key's frequency estimate to be reliable.
_MIN_SAMPLE_COUNT = 20
# Keys outside the top 100 hold under 1% of the rows each; AQE splits those as needed.
_MAX_HOT_KEYS = 100
# The bitmap is 8 MiB for any key count. With 10 million keys, the false positive rate is 1 in 7.
_SIEVE_BITS = 2**26


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
    sift: bool = False,
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has few rows per key: inner, left, semi or anti.

    If either side is small enough to broadcast, Spark picks the join strategy. Otherwise ``rows``
    is sampled to detect hot keys. These are salted in proportion to their frequency, and only their
    lookup rows are replicated across the salt buckets. The result equals that of a plain join.
    If the join keys are expensive to compute, pass a cheaper source of them as ``sampled``.

    With ``sift``, a large inner or semi join filters out most unmatched rows before the shuffle.
    This helps when the rows are wide and the lookup is cheap to scan again.
    """
    keys = list(on)
    is_large = not (fits_broadcast(lookup) or fits_broadcast(rows))
    buckets_by_hash = (
        hot_keys(rows if sampled is None else sampled, keys) if is_large else {}
    )
    if is_large and sift and how in ("inner", "left_semi"):
        rows = _prefilter_by_bitmap(rows, lookup, keys)
    if buckets_by_hash:
        schema = rows.schema.toNullable()
        typed_keys = (col(key).try_cast(schema[key].dataType) for key in keys)
        num_buckets = _salt_bucket_count(xxhash64(*typed_keys), buckets_by_hash)
        rows = rows.withColumn("_salt", spark_partition_id() % num_buckets)
        lookup = lookup.withColumn("_salt", explode(sequence(lit(0), num_buckets - 1)))
        keys.append("_salt")
    if not match_nulls:
        return rows.join(lookup, keys, how).drop("_salt")
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        "_salt", *aliases.values()
    )


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Detect hot keys by sampling and map each key's hash to its number of salt buckets."""
    counts = (
        rows.select(xxhash64(*keys).alias("hash"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .rollup("hash")
        .count()
        .where(col("count") >= _MIN_SAMPLE_COUNT)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS + 1)
    )
    key_counts = dict(counts.collect())
    rows_per_task = key_counts.pop(None, 0) / get_parallelism(rows.sparkSession)
    return {
        key: math.ceil(2 * n / rows_per_task)
        for key, n in key_counts.items()
        if 2 * n > rows_per_task
    }


def may_cause_skew(spark: SparkSession, count: int, total: int) -> bool:
    """Check if a key with ``count`` of ``total`` rows would overload a single task."""
    return 2 * count > total / get_parallelism(spark)


def _prefilter_by_bitmap(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter rows by a bitmap of lookup key hashes, keeping all matches plus false positives."""
    key_types = rows.select(*keys).dtypes
    # Keys with different types or a collation can compare equal but hash differently.
    if key_types != lookup.select(*keys).dtypes or any(
        " collate " in dtype for _, dtype in key_types
    ):
        return rows
    slot = pmod(xxhash64(*keys), lit(_SIEVE_BITS)) + 1
    bucket = bitmap_bucket_number(slot)
    bit = bitmap_bit_position(slot)
    bitmaps = lookup.groupBy(bucket.alias("_bucket")).agg(
        bitmap_construct_agg(bit).alias("_bitmap")
    )
    byte = substring("_bitmap", floor(bit / 8).cast("int") + 1, 1)
    is_set = getbit(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
    return rows.join(
        broadcast(bitmaps), (bucket == col("_bucket")) & is_set, "left_semi"
    )


def _salt_bucket_count(key_hash: Column, buckets_by_hash: dict[int, int]) -> Column:
    entries = ", ".join(
        f"{key}L, {num_buckets}" for key, num_buckets in buckets_by_hash.items()
    )
    return coalesce(expr(f"map({entries})")[key_hash], lit(1))
