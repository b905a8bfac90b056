"""Group near-duplicate documents with an exact Jaccard similarity join on word shingles.

The join uses prefix filtering: two similar sets must share one of their rarest shingles (their
prefix). Documents with the same prefix and size form a group, and candidate pairs are generated
between groups before being expanded to members (Bouros, Ge and Mamoulis, "Spatio-textual similarity
joins", 2012).

A large near-duplicate cluster has quadratically many links, but only a few are needed to connect
it. Each group is therefore first compared with just one pivot per prefix shingle. A second pass
checks all pairs that share a prefix shingle and are still in different components. Skipped links
never affect the connected components. Use ``similarity_links`` if you need every link.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    asc_nulls_last,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from driftload.functions.expressions import quoted
from driftload.functions.naming import make_unique_name
from driftload.llm.frames import materialize
from driftload.llm.shingles import build_ranked_shingle_sets
from driftload.operators.components import component_roots
from driftload.operators.sizes import estimate_input_bytes, get_parallelism
from driftload.operators.skew import join_lookup

WIDTH = 5
THRESHOLD = 0.75

# A shingle with more candidate group pairs than this is split across several tasks.
_PAIRS_PER_TASK = 1_000_000
# Counting the shingles in this much compressed text takes about 100 MB of memory.
_BYTES_PER_BUCKET = 10**7
# Larger groups are split into tiles of about this many members, processed by different tasks.
_MEMBERS_PER_TILE = 256


class SimilarityLinks(NamedTuple):
    """The result of a similarity join.

    Rows with identical shingle sets form an equivalence class and are not paired with each other.

    Attributes:
        members: Each row's ``doc_id``, ``n_shingles``, ``class_id`` (an arbitrary number) and
            ``n_links`` (the number of other rows it is similar to, including exact duplicates).
        pairs: One row per pair of similar classes, with ``class_id`` and ``other_class_id``, their
            smallest document ids as ``doc_id`` and ``other_id``, ``n_common`` and ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame


def similarity_components(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    width: int = WIDTH,
    buckets: int | None = None,
) -> DataFrame:
    """Return only ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of
    at least ``threshold``. Each connected component is identified by its smallest document id.
    Shingles are compared by 64-bit hash and counted in ``buckets`` partitions, by default one per
    task and at least one per 10 MB of input.

    Texts are never truncated. A text that is null or has no words has an empty set and no links.
    Rows that share an id form a single node with the links of all their texts. Rows with a null id
    are excluded from the join and the output. Empty input gives an empty result.
    """
    shingle_sets, group_join = _prepare_join(docs, threshold, width, buckets)
    return _with_components(shingle_sets, group_join.roots()).select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("component").alias("component_id"),
    )


def similarity_links(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    width: int = WIDTH,
    buckets: int | None = None,
) -> SimilarityLinks:
    """Return every link of the ``similarity_components`` join, and each row's link count.

    Exact duplicates add no pairs, but a cluster of n distinct near duplicates has about n * n / 2
    links, all of which are returned. ``similarity_components`` is far cheaper if you only need the
    connected components.

    Texts are never truncated. A text that is null or has no words forms its own class with no
    links. Rows that share an id are counted separately, and rows with a null id are excluded. Other
    columns are not returned, and empty input gives empty results.
    """
    shingle_sets, group_join = _prepare_join(docs, threshold, width, buckets)
    pairs = materialize(group_join.links())
    classes = materialize(group_join.classes())
    class_sizes = materialize(classes.groupBy("class_id").agg(count("*").alias("rows")))
    pair_cols = ["class_id", "other_class_id"]
    symmetric_pairs = pairs.select(*pair_cols).union(pairs.select(*reversed(pair_cols)))
    link_counts = materialize(
        join_lookup(
            symmetric_pairs,
            class_sizes.toDF("other_class_id", "rows"),
            ["other_class_id"],
        )
        .select("class_id", "rows")
        .union(class_sizes.selectExpr("class_id", "rows - 1"))
        .groupBy("class_id")
        .agg(F.sum("rows").alias("n_links"))
    )
    members = shingle_sets.join(
        join_lookup(classes, link_counts, ["class_id"]), "member", "left"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("class_id", "member").alias("class_id"),
        zeroifnull("n_links").alias("n_links"),
    )
    return SimilarityLinks(members, pairs)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = WIDTH
) -> DataFrame:
    """Deduplicate to one row per ``similarity_components`` component, preserving all columns.

    The row with the smallest id is kept, with ties broken by ascending text. Rows with a null id
    are always kept.
    """
    duplicate_ids = materialize(
        similarity_components(docs, threshold, width)
        .groupBy("doc_id", "component_id")
        .count()
        .where("doc_id != component_id OR count > 1")
    )
    columns = [quoted(name) for name in docs.columns]
    unique_docs = docs.join(
        duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti"
    ).select(*columns)
    tied_ids = duplicate_ids.where("doc_id = component_id")
    if tied_ids.isEmpty():
        return unique_docs
    rank_col = make_unique_name("_place", {name.lower() for name in docs.columns})
    window = Window.partitionBy("doc_id").orderBy(asc_nulls_last("text"))
    tied_docs = docs.join(tied_ids, "doc_id", "left_semi")
    first_rows = tied_docs.withColumn(rank_col, row_number().over(window)).where(
        col(rank_col) == 1
    )
    return unique_docs.union(first_rows.select(*columns))


class _GroupJoin:
    """A similarity self-join over the output of ``build_ranked_shingle_sets``.

    Identical sets are linked up front and deduplicated to one member. A group is identified by its
    smallest member. A posting records one shingle of a group's prefix and, in ``left``, how many
    shingles remain from that position on. That is an upper bound on the overlap with any group for
    which this is the first common shingle.
    """

    def __init__(self, shingle_sets: DataFrame, threshold: Fraction):
        self._similarity = threshold
        self._sets = shingle_sets.where("shared IS NOT NULL")
        n_shared, (numerator, denominator) = (
            F.size("shared"),
            threshold.as_integer_ratio(),
        )
        min_overlap = expr(
            f"(size * {numerator} + {denominator - 1}) div {denominator}"
        )
        prefix = F.slice("shared", 1, (n_shared - min_overlap + 1).cast("int"))
        unique_shingles_marker = when(n_shared < col("size"), col("member"))
        keyed_sets = materialize(
            self._sets.select(
                "member",
                "doc_id",
                _digest(col("size"), prefix).alias("prefix_key"),
                _digest(unique_shingles_marker, col("shared")).alias("set_key"),
            )
        )
        min_ids = F.min("member").alias("member"), F.min("doc_id").alias("doc_id")
        distinct_sets = materialize(
            keyed_sets.groupBy("prefix_key", "set_key").agg(*min_ids)
        )
        canonical = distinct_sets.selectExpr(
            "set_key", "member AS class_id", "doc_id AS other_id"
        )
        self._copies = join_lookup(keyed_sets, canonical, ["set_key"])
        groups = distinct_sets.groupBy("prefix_key").agg(F.min("member").alias("group"))
        self._members = materialize(
            join_lookup(distinct_sets, groups, ["prefix_key"]).select(
                "group", "member", "doc_id"
            )
        )
        self._postings = materialize(
            self._sets.select(
                "member", "size", n_shared.alias("n_shared"), prefix.alias("prefix")
            )
            .join(self._members.where("member = group"), "member")
            .select(
                "group",
                "size",
                "n_shared",
                posexplode("prefix").alias("place", "shingle"),
            )
            .selectExpr("shingle", "group", "size", "n_shared - place AS left")
        )

    def roots(self) -> DataFrame:
        """Return the component ``root`` of each ``node`` that is not itself a root."""
        duplicate_links = self._copies.select("doc_id", "other_id")
        roots = component_roots(
            duplicate_links.union(self._verified(self._pivot_pairs()))
        )
        members = materialize(_with_components(self._members, roots))
        cell_pairs = self._open_pairs(members.select("group", "component").distinct())
        if cell_pairs.isEmpty():
            return roots
        members = members.select("group", "component", "member")
        others = members.toDF("other_group", "other_component", "other")
        candidates = cell_pairs.join(members, members.columns[:2]).join(
            others, others.columns[:2]
        )
        links = materialize(self._verified(candidates))
        return roots if links.isEmpty() else component_roots(roots.union(links))

    def classes(self) -> DataFrame:
        """Map each ``member`` with shared shingles to ``class_id``, the first identical member."""
        return self._copies.select("member", "class_id")

    def links(self) -> DataFrame:
        """Compute ``SimilarityLinks.pairs``, shuffling each set once per tile for verification."""
        n_tiles = ceil(count("*") / _MEMBERS_PER_TILE).alias("tiles")
        groups = materialize(
            self._members.groupBy("group").agg(count("*").alias("members"), n_tiles)
        )
        left_sets = materialize(
            join_lookup(self._members, groups, ["group"])
            .join(self._sets.drop("doc_id"), "member")
            .withColumn("tile", pmod(xxhash64("member"), "tiles"))
            .selectExpr(
                "group", "tile", "member AS class_id", "doc_id", "size", "shared"
            )
        )
        right_sets = left_sets.toDF(
            *(f"other_{name.removeprefix('doc_')}" for name in left_sets.columns)
        )
        probes = join_lookup(self._tile_pairs(groups), left_sets, ["group", "tile"])
        # Repartition explicitly: tile pairs are small in bytes but expensive to process.
        probes = probes.repartition(
            get_parallelism(left_sets.sparkSession), "class_id", "other_tile"
        )
        overlap = col("n_common")
        size = col("size")
        other_size = col("other_size")
        return (
            join_lookup(probes, right_sets, ["other_group", "other_tile"])
            .where("group != other_group OR class_id < other_class_id")
            .withColumn("n_common", F.size(array_intersect("shared", "other_shared")))
            .where(self._suffices(overlap, size, other_size))
            .withColumn("similarity", overlap / (size + other_size - overlap))
            .select(
                "class_id",
                "other_class_id",
                "doc_id",
                "other_id",
                "n_common",
                "similarity",
            )
        )

    def _tile_pairs(self, groups: DataFrame) -> DataFrame:
        """Return the tile pairs within each group and between groups that pass the filters."""
        pair_cols = "group", "other_group"
        pairs = (
            self._open_pairs(groups.selectExpr("group", "group AS component"))
            .select(
                least(*pair_cols).alias("group"),
                greatest(*pair_cols).alias("other_group"),
            )
            .distinct()
            .union(groups.where("members > 1").select("group", "group"))
        )
        tiles = groups.select("group", explode(sequence(lit(0), col("tiles") - 1)))
        pairs = join_lookup(materialize(pairs), tiles.toDF("group", "tile"), ["group"])
        return materialize(
            join_lookup(pairs, tiles.toDF("other_group", "other_tile"), ["other_group"])
        )

    def _pivot_pairs(self) -> DataFrame:
        """Pair each ``member`` with the first member of its group and of its shingles' pivots.

        A shingle's pivot is the group with the fewest rarer shingles. In a near-duplicate cluster,
        that is the group closest to the original.
        """
        n_rarer = col("size") - col("left")
        pivot_rank = shiftleft(n_rarer, 32) + pmod(xxhash64("group"), lit(2**32))
        pivots = (
            self._postings.groupBy("shingle")
            .agg(min_by("group", pivot_rank).alias("other"), count("*").alias("groups"))
            .where("groups > 1")
        )
        group_pivots = join_lookup(self._postings, pivots, ["shingle"]).where(
            "group != other"
        )
        cross_group = join_lookup(
            self._members, group_pivots.select("group", "other").distinct(), ["group"]
        )
        within_group = self._members.where("member != group").select("member", "group")
        return cross_group.select("member", "other").union(within_group)

    def _open_pairs(self, cells: DataFrame) -> DataFrame:
        """Return the cross-component cell pairs that pass the prefix and positional filters.

        A cell is the subset of a ``group`` in one ``component``. For each shingle, cells in the
        largest component are never compared with each other: only the cells outside it are joined
        against all cells.
        """
        postings = self._postings.join(cells, "group")
        # The smaller of two similar sets must pass the positional filter against its own size.
        in_index_prefix = self._suffices(col("left"), col("size"), col("size"))
        n_outside_largest = F.sum("cells") - F.max("cells")
        candidate_shingles = (
            postings.groupBy("shingle", "component")
            .agg(count("*").alias("cells"), bool_or(in_index_prefix).alias("early"))
            .groupBy("shingle")
            .agg(
                max_by("component", "cells").alias("largest"),
                ceil(n_outside_largest / _PAIRS_PER_TASK * F.sum("cells")).alias(
                    "parts"
                ),
                bool_or("early").alias("early"),
            )
            .where("parts > 0 AND early")
        )
        postings = materialize(
            join_lookup(
                self._postings, materialize(candidate_shingles), ["shingle"]
            ).join(cells, "group")
        )
        salted = postings.withColumn(
            "part", pmod(xxhash64("group", "component"), "parts")
        )
        replicated = postings.where("component != largest").select(
            "shingle",
            explode(sequence(lit(0), col("parts") - 1)).alias("part"),
            *(
                col(key).alias(f"other_{key}")
                for key in ("group", "component", "size", "left")
            ),
        )
        max_overlap = least("left", "other_left")
        return materialize(
            salted.join(replicated, ["shingle", "part"])
            .where("component = largest OR component < other_component")
            .where(self._suffices(max_overlap, col("size"), col("other_size")))
            .select("group", "component", "other_group", "other_component")
            .distinct()
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the document ids of the (``member``, ``other``) pairs that meet the threshold."""
        other_sets = self._sets.toDF("other", "other_id", "other_size", "other_shared")
        overlap = F.size(array_intersect("shared", "other_shared"))
        return (
            join_lookup(
                materialize(candidates.select("member", "other")), other_sets, ["other"]
            )
            .join(self._sets, "member")
            .where(self._suffices(overlap, col("size"), col("other_size")))
            .select("doc_id", "other_id")
        )

    def _suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check the Jaccard threshold for the given overlap and sizes, using integer arithmetic."""
        numerator, denominator = self._similarity.as_integer_ratio()
        return (
            overlap.cast("long") * (numerator + denominator)
            >= (size + other_size) * numerator
        )


def _prepare_join(
    docs: DataFrame, threshold: float, width: int, buckets: int | None
) -> tuple[DataFrame, _GroupJoin]:
    """Build the documents' ranked shingle sets and return them with their ``_GroupJoin``."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    buckets = buckets or max(
        get_parallelism(docs.sparkSession),
        estimate_input_bytes(docs) // _BYTES_PER_BUCKET,
    )
    shingle_sets = materialize(
        build_ranked_shingle_sets(docs, width, min_similarity, buckets)
    )
    return shingle_sets, _GroupJoin(shingle_sets, min_similarity)


def _digest(*columns: Column) -> Column:
    """Return a 128-bit hash of the columns as a struct of two 64-bit halves."""
    halves = (xxhash64(lit(half), *columns).alias(half) for half in ("high", "low"))
    return struct(*halves)


def _with_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("root", "doc_id"))
