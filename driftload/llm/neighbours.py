"""Approximate nearest neighbour search by Euclidean distance, using a distributed kd-tree.

The top of the tree is fitted on a sample of the projected vectors and splits the space into cells.
An oversized cell, such as one with many duplicates, is hash-partitioned by id into parts. Each part
gets its own tree, whose leaves are the rows of the index.

A query first searches one part of its own cell to get an initial k-th nearest distance. It then
searches only the cells that pass the chi-square test for that distance. Identical queries are
deduplicated first, which avoids pairwise comparisons between duplicate vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    dense_rank,
    desc,
    exists,
    forall,
    isnotnull,
    lit,
    pmod,
    size,
    sqrt,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from driftload.llm.frames import materialize
from driftload.llm.projected_search import (
    KdTree,
    Shard,
    chi_square_quantile,
    project,
    squared_box_distances,
)
from driftload.operators.sizes import get_parallelism
from driftload.operators.skew import join_lookup

CONFIDENCE = 0.97

_LEAF_SIZE = 64
_QUERIES_PER_BLOCK = 512
_MIN_SAMPLES_PER_CELL = 8
# Disables pruning: no projection scales a squared distance by a factor this large.
_EXHAUSTIVE = 1e12
# A row is a leaf of the index, or a block of queries with ``bounds`` on their squared distances.
_BLOCK_SCHEMA = pa.schema(
    dict.fromkeys(["cell", "part"], pa.int64())
    | dict.fromkeys(["ids", "vectors", "bounds"], pa.binary())
)
_MATCHES_SCHEMA = "query_id long, vec_id long, square double"
_LAYOUT_SCHEMA = "directions array<array<double>>, axes array<long>, cuts array<double>, parts array<long>"


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return each ``vec_id`` with its ``embedding`` cast to a ``vector`` of doubles.

    Rows are dropped if the id is null, or the vector is null, empty, all zeros or has a null or
    non-finite component. Duplicate ids keep the lexicographically smallest vector.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return (
        df.where(
            isnotnull("vec_id") & is_finite & exists(vector, lambda value: value != 0)
        )
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("vector"))
    )


@dataclass(frozen=True)
class _PartitionLayout:
    """Maps vectors to partitions. Bounded by the sample size, so it can be sent to every task."""

    directions: np.ndarray
    top: KdTree
    parts: np.ndarray

    def visits(
        self, stretch: float | None, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Route query blocks to all parts in range, or to their own part if ``stretch`` is None."""
        low, high = self.top.regions(len(self.directions))
        for batch in batches:
            for start in range(0, len(batch), _QUERIES_PER_BLOCK):
                block = batch.slice(start, _QUERIES_PER_BLOCK)
                ids = block["vec_id"].to_numpy()
                bounds = block["bound"].to_numpy()
                vectors = _to_matrix(block["vector"], self.directions)
                points = project(vectors, self.directions)
                if stretch is None:
                    routes = self._homes(ids, points)
                else:
                    routes = self._all(
                        squared_box_distances(points, low, high)
                        <= stretch * bounds[:, None]
                    )
                for cell, part, mask in routes:
                    row = _serialize_block(
                        cell, part, ids[mask], vectors[mask], bounds[mask]
                    )
                    yield pa.RecordBatch.from_pylist([row], _BLOCK_SCHEMA)

    def _homes(self, ids: np.ndarray, points: np.ndarray) -> Iterator[tuple]:
        cells = self.top.leaf_of(points)
        parts = _hash_partition(ids, self.parts[cells])
        for cell, part in set(zip(cells.tolist(), parts.tolist())):
            yield cell, part, (cells == cell) & (parts == part)

    def _all(self, in_range: np.ndarray) -> Iterator[tuple]:
        for cell in np.flatnonzero(in_range.any(axis=0)).tolist():
            for part in range(self.parts[cell]):
                yield cell, part, in_range[:, cell]


@dataclass(frozen=True)
class NeighbourIndex:
    """A nearest neighbour index over the vectors returned by ``select_valid_vectors``.

    Distances require equal dimensions, so only vectors of the most common dimension are used.
    """

    leaves: DataFrame
    layout: _PartitionLayout

    @classmethod
    def of(
        cls,
        df: DataFrame,
        projections: int = 12,
        part_size: int = 8192,
        sample_size: int = 20_000,
        seed: int = 0,
    ) -> Self:
        """Index all valid vectors, fitting the top of the tree on at most ``sample_size``."""
        vectors = materialize(select_valid_vectors(df))
        dim_counts = vectors.groupBy(size("vector").alias("length")).count()
        dim, num_vectors = dim_counts.orderBy(desc("count"), "length").first() or (1, 1)
        vectors = vectors.where(size("vector") == dim)
        directions = np.random.default_rng(seed).standard_normal((projections, dim))
        sampled = vectors.where(
            pmod(xxhash64("vec_id"), lit(num_vectors)) < 0.9 * sample_size
        )
        sample = (
            sampled.orderBy("vec_id")
            .limit(sample_size)
            .toArrow()["vector"]
            .combine_chunks()
        )
        samples_per_cell = max(
            len(sample) * part_size / num_vectors, _MIN_SAMPLES_PER_CELL
        )
        top_tree, _ = KdTree.fit(
            project(_to_matrix(sample, directions), directions), samples_per_cell
        )

        def assign_cell(column: pa.Array) -> pa.Array:
            return pa.array(
                top_tree.leaf_of(project(_to_matrix(column, directions), directions))
            )

        def assign_part(ids: pa.Array, cells: pa.Array) -> pa.Array:
            return pa.array(
                _hash_partition(ids.to_numpy(), part_counts[cells.to_numpy()])
            )

        assigned = materialize(
            vectors.withColumn("cell", arrow_udf(assign_cell, "long")("vector"))
        )
        part_counts = np.ones(len(top_tree.cuts) + 1, np.int64)
        for cell, count in assigned.groupBy("cell").count().collect():
            part_counts[cell] = max(round(count / part_size), 1)
        leaves = (
            assigned.withColumn(
                "part", arrow_udf(assign_part, "long")("vec_id", "cell")
            )
            .groupBy("cell", "part")
            .applyInArrow(
                lambda part: _build_leaf_blocks(part, directions),
                from_arrow_schema(_BLOCK_SCHEMA),
            )
        )
        return cls(
            materialize(leaves), _PartitionLayout(directions, top_tree, part_counts)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written by ``save``."""
        directions, axes, cuts, part_counts = spark.read.parquet(
            f"{path}/layout"
        ).first()
        top_tree = KdTree(np.array(axes, np.int64), np.array(cuts))
        layout = _PartitionLayout(
            np.array(directions), top_tree, np.array(part_counts, np.int64)
        )
        return cls(spark.read.parquet(f"{path}/leaves"), layout)

    def save(self, path: str) -> None:
        """Write the index to a new directory. A partially written index cannot be loaded."""
        self.leaves.write.parquet(f"{path}/leaves")
        layout = self.layout
        arrays = layout.directions, layout.top.axes, layout.top.cuts, layout.parts
        layout_df = self.leaves.sparkSession.createDataFrame(
            [[a.tolist() for a in arrays]], _LAYOUT_SCHEMA
        )
        layout_df.coalesce(1).write.parquet(f"{path}/layout")

    def search(
        self, queries: DataFrame, k: int = 10, confidence: float = CONFIDENCE
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each valid vector in ``queries``.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact distance as ``score``. A
        query never matches its own id, and ties go to the smaller id. Each true neighbour is found
        with a probability of at least ``confidence``, and 1 makes the search exhaustive. With fewer
        than ``k`` candidates, all are returned. With no queries or candidates, the result is empty.
        See ``select_valid_vectors`` for which vectors are valid.
        """
        num_projections, dim = self.layout.directions.shape
        stretch = (
            chi_square_quantile(confidence, num_projections)
            if confidence < 1
            else _EXHAUSTIVE
        )
        queries = materialize(
            select_valid_vectors(queries).where(size("vector") == dim)
        )
        unique_queries = materialize(
            queries.groupBy("vector").agg(F.min("vec_id").alias("vec_id"))
        )
        # Fetch one extra neighbour because self-matches are filtered out below.
        nearest = materialize(self._nearest(unique_queries, k + 1, stretch)).drop(
            "rank"
        )
        query_mapping = join_lookup(
            queries.toDF("query_id", "vector"),
            unique_queries.toDF("vector", "first"),
            ["vector"],
        ).drop("vector")
        matches = join_lookup(
            query_mapping, nearest.withColumnRenamed("query_id", "first"), ["first"]
        )
        return _rank_top_k(matches.where("vec_id != query_id"), k)

    def recall(
        self, queries: DataFrame, k: int = 10, confidence: float = CONFIDENCE
    ) -> float:
        """Return the fraction of true neighbours that ``search`` finds, or 1 if there are none."""
        join_keys = ["query_id", "vec_id"]
        ground_truth = self.search(queries, k, confidence=1).select(*join_keys)
        joined = ground_truth.join(
            self.search(queries, k, confidence), join_keys, "left"
        )
        return joined.selectExpr("nvl(try_divide(count(score), count(*)), 1)").first()[
            0
        ]

    def _nearest(self, queries: DataFrame, k: int, stretch: float) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each query, including self-matches."""
        unbounded = lit(float("inf"))
        local_matches = materialize(
            self._found(queries.withColumn("bound", unbounded), k, stretch, None)
        )
        bounds = local_matches.groupBy(col("query_id").alias("vec_id")).agg(
            when(F.count("*") == k, F.max("square")).alias("bound")
        )
        bounded_queries = queries.join(bounds, "vec_id", "left").withColumn(
            "bound", coalesce("bound", unbounded)
        )
        matches = local_matches.union(self._found(bounded_queries, k, stretch, stretch))
        return _rank_top_k(matches.withColumn("score", sqrt("square")), k).distinct()

    def _found(
        self, queries: DataFrame, k: int, stretch: float, routing_stretch: float | None
    ) -> DataFrame:
        """Route query blocks to their target parts and search them, streaming part by part."""
        query_blocks = queries.mapInArrow(
            partial(self.layout.visits, routing_stretch), self.leaves.schema
        )
        return (
            self.leaves.union(query_blocks)
            .repartition(get_parallelism(queries.sparkSession), "cell", "part")
            .sortWithinPartitions("cell", "part", isnotnull("bounds"), "ids")
            .mapInArrow(
                partial(_search, self.layout.directions, k, stretch), _MATCHES_SCHEMA
            )
        )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _search(
    directions: np.ndarray, k: int, stretch: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, part_rows in groupby(rows, lambda row: (row["cell"], row["part"])):
        leaves, shard = [], None
        for row in part_rows:
            ids = np.frombuffer(row["ids"], np.int64)
            vectors = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
            if row["bounds"] is None:
                leaves.append((ids, vectors))
            elif leaves:
                shard = shard or Shard(leaves, directions)
                matches = shard.nearest(
                    ids, vectors, np.frombuffer(row["bounds"]), k, stretch
                )
                yield pa.record_batch(list(matches), ["query_id", "vec_id", "square"])


def _build_leaf_blocks(part: pa.Table, directions: np.ndarray) -> pa.Table:
    part = part.sort_by("vec_id")
    ids = part["vec_id"].to_numpy()
    vectors = _to_matrix(part["vector"].combine_chunks(), directions)
    _, leaves = KdTree.fit(project(vectors, directions), _LEAF_SIZE)
    part_key = part["cell"][0].as_py(), part["part"][0].as_py()
    return pa.Table.from_pylist(
        [_serialize_block(*part_key, ids[idx], vectors[idx]) for idx in leaves],
        _BLOCK_SCHEMA,
    )


def _serialize_block(cell: int, part: int, *arrays: np.ndarray) -> dict:
    return dict(
        zip(_BLOCK_SCHEMA.names, [cell, part, *(array.tobytes() for array in arrays)])
    )


def _to_matrix(vectors: pa.Array, directions: np.ndarray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), directions.shape[1])


def _hash_partition(ids: np.ndarray, part_counts: np.ndarray) -> np.ndarray:
    hashes = ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    return hashes.view(np.int64) % part_counts
