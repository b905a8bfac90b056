"""Find all pairs of names within edit distance 2, using blocking to avoid a cross join.

Each name is split into equal segments. Two edits affect at most two of them, so a similar name has
the same text before, between and after some pair of segments. Those three substrings form the
blocking key. The method is exact, and the number of keys per name is independent of its length.

Names in an oversized block, such as those with a long common prefix, differ only in that key's two
segments. They are re-blocked on just those segments, with the block's common prefix and suffix
stripped. Once the remainder is short, they are blocked on its variants with up to two deletions.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    inline,
    least,
    length,
    levenshtein,
    lower,
)

from driftload.operators.skew import join_lookup
from driftload.sources.scratch import stage

_NUM_SEGMENTS = 16
# Possible length changes from two edits: (through the first edited segment, in total).
_SHIFT_LENGTH_DELTAS = ((-1, 0), (0, 0), (1, 0), (0, 1), (1, 1), (1, 2))
# A block is oversized if it would pair each of its names with more than this many others.
_MAX_BLOCK_SIZE = 16


def find_similar_pairs(names: DataFrame) -> DataFrame:
    """Return similar pairs ``name_a`` < ``name_b`` and their Levenshtein ``distance``.

    ``names`` must be a single column of distinct names. They are compared in lowercase.
    """
    distance = levenshtein(lower("name_a"), lower("name_b"), 2)
    pairs = generate_candidate_pairs(names).withColumn(
        "distance", distance.cast("bigint")
    )
    return pairs.where("distance >= 0").distinct()


def generate_candidate_pairs(names: DataFrame) -> DataFrame:
    """Return a superset of the similar pairs ``name_a`` < ``name_b``, possibly with duplicates."""
    texts = names.toDF("name").selectExpr("name", "lower(name) AS text", "0L AS scope")
    pairs = None
    while True:
        keyed = stage(_generate_segment_keys(texts))
        base_keys = keyed.where("is_base")
        oversized = stage(
            base_keys.groupBy("key")
            .count()
            .where(col("count") > _MAX_BLOCK_SIZE)
            .select("key")
        )
        candidates = _join_on_blocking_key(
            join_lookup(base_keys, oversized, ["key"], "left_anti"), keyed
        )
        pairs = candidates if pairs is None else pairs.union(candidates)
        if oversized.isEmpty():
            return pairs
        remainders = stage(
            _strip_common_affixes(
                stage(join_lookup(keyed, oversized, ["key"], "left_semi"))
            )
        )
        deletion_keys = stage(_generate_deletion_keys(remainders.where("is_short")))
        pairs = pairs.union(_join_on_blocking_key(deletion_keys, deletion_keys, "<"))
        texts = remainders.where("NOT is_short")


def _join_on_blocking_key(
    left: DataFrame, right: DataFrame, comparison: str = "!="
) -> DataFrame:
    return (
        left.selectExpr("name AS one", "key")
        .join(right.selectExpr("name AS other", "key"), "key")
        .where(f"one {comparison} other")
        .selectExpr("least(one, other) AS name_a", "greatest(one, other) AS name_b")
    )


def _strip_common_affixes(blocks: DataFrame) -> DataFrame:
    """Strip each block's common prefix and suffix from ``rest``, giving a text scoped by key."""

    def prefix_length(expr: str) -> Column:
        """Return the common prefix length of the min and max, which holds for the whole group."""
        prefixes_match = f"n -> left(min({expr}), n) = left(max({expr}), n)"
        return F.expr(
            f"array_max(filter(sequence(0, min(length(rest))), {prefixes_match}))"
        )

    affix_lengths = blocks.groupBy("key").agg(
        prefix_length("rest").alias("prefix"),
        least(
            prefix_length("reverse(rest)"),
            F.min(length("rest")) - prefix_length("rest"),
        ).alias("suffix"),
        F.max(length("rest")).alias("longest"),
    )
    return join_lookup(blocks, affix_lengths, ["key"]).selectExpr(
        "name",
        "substr(rest, prefix + 1, length(rest) - prefix - suffix) AS text",
        "key AS scope",
        f"longest - prefix - suffix <= {_NUM_SEGMENTS} AS is_short",
    )


def _generate_segment_keys(texts: DataFrame) -> DataFrame:
    """Generate blocking keys matching each text to those in its scope it may be an edit of.

    ``rest`` holds the segments excluded from the key. ``is_base`` marks the keys for which the
    text is itself the unedited base string.
    """

    def offset(segment: str) -> str:
        return f"int(base * ({segment}) div {_NUM_SEGMENTS})"

    bounds = [
        "0",
        offset("first"),
        f"{offset('first + 1')} + shift",
        f"{offset('second')} + shift",
    ]
    bounds += [f"{offset('second + 1')} + growth", "base + growth"]
    spans = list(zip(bounds, bounds[1:]))
    substrings = [
        f"substr(text, {start} + 1, {end} - ({start}))" for start, end in spans
    ]
    return (
        texts.select(
            "name",
            "text",
            "scope",
            _explode_pairs(_SHIFT_LENGTH_DELTAS).alias("shift", "growth"),
        )
        .withColumn("base", length("text") - col("growth"))
        .where("base >= 0")
        .select(
            "*",
            _explode_pairs(tuple(combinations(range(_NUM_SEGMENTS), 2))).alias(
                "first", "second"
            ),
        )
        .where(" AND ".join(f"{start} <= {end}" for start, end in spans[1::2]))
        .selectExpr(
            "name",
            f"xxhash64(scope, base, {', '.join(substrings[::2])}) AS key",
            f"concat({', '.join(substrings[1::2])}) AS rest",
            "shift = 0 AND growth = 0 AS is_base",
        )
        .groupBy("name", "key", "rest")
        .agg(bool_or("is_base").alias("is_base"))
    )


def _generate_deletion_keys(texts: DataFrame) -> DataFrame:
    """Generate a key per variant with up to two deletions. Positions past the end are no-ops."""
    deletion_expr = "overlay(overlay(text, '', second, 1), '', first, 1)"
    return (
        texts.selectExpr("*", "explode(sequence(1, length(text) + 1)) AS first")
        .selectExpr("*", "explode(sequence(first + 1, length(text) + 2)) AS second")
        .selectExpr("name", f"xxhash64(scope, {deletion_expr}) AS key")
        .distinct()
    )


def _explode_pairs(pairs: tuple[tuple[int, int], ...]) -> Column:
    return inline(F.expr("array(" + ", ".join(f"struct{pair}" for pair in pairs) + ")"))
