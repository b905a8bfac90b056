"""Deduplicate lines across documents, using an index that supports incremental inserts and deletes.

Texts are split on line feeds. A line's key is the 128-bit hash of the line after trimming ASCII
whitespace and lowercasing A to Z. A key is repeated if it occurs in at least two documents. Lines
with a repeated key are kept only in the key's owner, the document with the smallest id.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from driftload.functions.expressions import let
from driftload.llm.arrays import iter_batch_slices, hash_128
from driftload.llm.cuckoo import CuckooFilter
from driftload.llm.frames import (
    ROW_KEY,
    select_keyed_texts,
    materialize,
    text_columns,
    join_findings,
)
from driftload.operators.sizes import get_parallelism
from driftload.operators.skew import join_lookup

MIN_LENGTH = 10
# A filter with this many keys takes a few MB, which is small next to the batch of lines probing it.
KEYS_PER_SHARD = 1_000_000

# The high half of the hash selects the shard; the low half is inserted into that shard's filter.
_KEY = ["high", "low"]
_LINES_SCHEMA = "doc_id long, text_hash long, line int, high long, low long"
_FILTERS_SCHEMA = "shard long, filter binary"
_TABLES = ("references", "counts", "filters")
_SETTINGS = ("min_length", "shards", "keys_per_shard")
_MAX_PROBES_PER_BATCH = 1_000_000


def drop_repeated_lines(
    docs: DataFrame, min_length: int = MIN_LENGTH, report: bool = True
) -> DataFrame:
    """Build an index and deduplicate lines in one call. See ``LineIndex.clean`` for the rules."""
    lines = materialize(_extract_keyed_lines(docs, min_length))
    index = LineIndex._of_lines(
        lines, min_length, get_parallelism(docs.sparkSession), KEYS_PER_SHARD
    )
    return index._clean(docs, lines, report)


@dataclass(frozen=True)
class LineIndex:
    """An immutable inverted index from line keys to documents. Updates return a new index.

    ``references`` has one row per key and document, and ``counts`` has each key's number of
    ``documents`` and its ``owner``. ``filters`` has one cuckoo filter of repeated keys per shard,
    which lets most lines skip the join with ``counts``. Exact counts determine when a key is added
    to or removed from its filter, so a delete never removes the fingerprint of a remaining key.

    ``shards`` doubles whenever the average shard would exceed ``keys_per_shard``, so filters and
    the tasks that build or probe them stay bounded in size as the corpus grows.

    Texts are not stored. To propagate an update to other documents, call ``outdated_since`` with
    the previous index and clean the original texts of the documents it returns.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_length: int
    shards: int
    keys_per_shard: int = KEYS_PER_SHARD

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        min_length: int = MIN_LENGTH,
        shards: int | None = None,
        keys_per_shard: int = KEYS_PER_SHARD,
    ) -> Self:
        """Build an index of the lines with at least ``min_length`` code points after trimming.

        ``shards`` is the minimum shard count and defaults to one per task.
        """
        shards = shards or get_parallelism(docs.sparkSession)
        return cls._of_lines(
            _extract_keyed_lines(docs, min_length), min_length, shards, keys_per_shard
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written by ``save``."""
        settings = spark.read.parquet(f"{path}/settings").first()
        return cls(
            *(spark.read.parquet(f"{path}/{name}") for name in _TABLES), *settings
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory. A partially written index cannot be loaded."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = (lit(getattr(self, name)).alias(name) for name in _SETTINGS)
        self.counts.sparkSession.range(1).select(*settings).write.parquet(
            f"{path}/settings"
        )

    def insert(self, docs: DataFrame) -> Self:
        """Return a new index that includes these documents' lines. Inserts are idempotent."""
        incoming_refs = _distinct_references(
            _extract_keyed_lines(docs, self.min_length)
        )
        new_refs = materialize(
            incoming_refs.join(self.references, incoming_refs.columns, "left_anti")
        )
        return self._recounted(self.references.unionByName(new_refs), new_refs)

    def delete(self, docs: DataFrame) -> Self:
        """Return a new index without the given ``doc_id`` values. Unknown ids are ignored."""
        ids = docs.select("doc_id").distinct()
        remaining_refs = materialize(self.references.join(ids, "doc_id", "left_anti"))
        return self._recounted(
            remaining_refs, self.references.join(ids, "doc_id", "left_semi")
        )

    def outdated_since(self, previous: Self) -> DataFrame:
        """Return each ``doc_id`` present in both indexes whose cleaned text differs between them.

        A document regains a line when its owner is deleted, or loses one to a smaller id. No text
        is read: of a key's old and new owners, only the larger id can reference it in both indexes.
        """
        previous_owners = previous.counts.select(*_KEY, col("owner").alias("former"))
        affected = (
            self.counts.join(previous_owners, _KEY)
            .where("owner != former")
            .select(*_KEY, greatest("owner", "former").alias("doc_id"))
        )
        for index in (self, previous):
            affected = affected.join(index.references, affected.columns, "left_semi")
        return affected.select("doc_id").distinct()

    def clean(self, docs: DataFrame, report: bool = True) -> DataFrame:
        """Drop from each ``text`` all lines with a repeated key that another document owns.

        With ``report``, add ``n_lines``, counted before dropping, and ``n_dropped``.

        All rows are kept, even if their text becomes empty. A null or empty text counts as one
        empty line and is unchanged. Rows that share an id count as one document. Rows with a null
        id are neither counted nor changed. Texts are read in full. Empty input gives empty output.
        """
        return self._clean(
            docs, materialize(_extract_keyed_lines(docs, self.min_length)), report
        )

    @classmethod
    def _of_lines(
        cls, lines: DataFrame, min_length: int, shards: int, keys_per_shard: int
    ) -> Self:
        references = materialize(_distinct_references(lines))
        counts = materialize(_counts(references))
        shards = _required_shard_count(counts, shards, keys_per_shard)
        filters = materialize(
            _build_filters(_with_shard(_repeated_keys(counts), shards))
        )
        return cls(references, counts, filters, min_length, shards, keys_per_shard)

    def _recounted(self, references: DataFrame, changed_refs: DataFrame) -> Self:
        """Recompute the counts for the keys in ``changed_refs`` and update the filters."""
        changed_keys = materialize(changed_refs.select(*_KEY).distinct())
        old_counts = self.counts.join(changed_keys, _KEY, "left_semi")
        new_counts = materialize(
            _counts(join_lookup(references, changed_keys, _KEY, "left_semi"))
        )
        counts = materialize(
            self.counts.join(changed_keys, _KEY, "left_anti").unionByName(new_counts)
        )
        shards = _required_shard_count(counts, self.shards, self.keys_per_shard)
        if shards == self.shards:
            filters = self._patched_filters(counts, old_counts, new_counts)
        else:
            filters = materialize(
                _build_filters(_with_shard(_repeated_keys(counts), shards))
            )
        return replace(
            self, references=references, counts=counts, filters=filters, shards=shards
        )

    def _patched_filters(
        self, counts: DataFrame, old_counts: DataFrame, new_counts: DataFrame
    ) -> DataFrame:
        """Return the filters with newly repeated keys added and no longer repeated keys removed."""
        changes = (
            _repeated_keys(new_counts)
            .withColumn("change", lit(1))
            .unionByName(_repeated_keys(old_counts).withColumn("change", lit(-1)))
            .groupBy(*_KEY)
            .agg(F.sum("change").alias("change"))
            .where("change != 0")
        )
        patched = materialize(
            self.filters.groupBy("shard")
            .cogroup(_with_shard(changes, self.shards).groupBy("shard"))
            .applyInArrow(_patch, _FILTERS_SCHEMA)
        )
        keys_to_rebuild = _with_shard(_repeated_keys(counts), self.shards).join(
            patched, "shard", "left_anti"
        )
        return patched.unionByName(materialize(_build_filters(keys_to_rebuild)))

    def _clean(self, docs: DataFrame, lines: DataFrame, report: bool) -> DataFrame:
        lines_to_drop = (
            join_lookup(
                materialize(self._admitted(lines)), _repeated_keys(self.counts), _KEY
            )
            .where("doc_id != owner")
            .groupBy(*ROW_KEY)
            .agg(collect_set("line").alias("finding"))
        )

        def build_output_columns(line_numbers: Column) -> dict[str, Column]:
            columns = text_columns(docs, _remove_lines(col("text"), line_numbers))
            if report:
                newline_count = octet_length("text") - octet_length(
                    F.replace("text", lit("\n"))
                )
                columns["n_lines"] = zeroifnull(newline_count).cast("long") + 1
                columns["n_dropped"] = zeroifnull(array_size(line_numbers)).cast("long")
            return columns

        return join_findings(docs, lines_to_drop, build_output_columns)

    def _admitted(self, lines: DataFrame) -> DataFrame:
        """Return the lines whose key may be repeated according to their shard's filter.

        Skewed shards, such as one with a very common line, are salted into several parts. Each
        part probes its own copy of the filter.
        """
        lines = _with_shard(lines, self.shards)
        lines_per_part = min(
            math.ceil(1.5 * lines.count() / self.shards) or 1, _MAX_PROBES_PER_BATCH
        )
        part_counts = lines.groupBy("shard").agg(
            ceil(count("*") / lines_per_part).alias("parts")
        )
        broadcast_counts = broadcast(materialize(part_counts))  # one row per shard
        salted_lines = lines.join(broadcast_counts, "shard").withColumn(
            "part", pmod(xxhash64("doc_id", "line"), "parts")
        )
        replicated_filters = self.filters.join(broadcast_counts, "shard").select(
            "shard", "filter", explode(sequence(lit(0), col("parts") - 1)).alias("part")
        )
        return (
            salted_lines.drop("parts")
            .groupBy("shard", "part")
            .cogroup(replicated_filters.groupBy("shard", "part"))
            .applyInArrow(_probe_filter, _LINES_SCHEMA)
        )


def _extract_keyed_lines(docs: DataFrame, min_length: int) -> DataFrame:
    texts = select_keyed_texts(docs).dropna(subset=["doc_id", "text"])
    return texts.mapInArrow(partial(_split_lines, min_length), _LINES_SCHEMA)


def _split_lines(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[rows] for batch in batches for rows in iter_batch_slices(batch["text"])
    ):
        lines = pc.split_pattern(pc.ascii_lower(docs["text"]), "\n")
        keys = pc.ascii_trim(lines.flatten(), " \t\n\v\f\r")
        key_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
        rows = pc.list_parent_indices(lines).to_numpy()[key_indices]
        high, low = hash_128(keys.take(key_indices).cast(pa.binary()).to_numpy(False)).T
        line_numbers = (key_indices - lines.offsets.to_numpy()[rows]).astype(np.int32)
        columns = {name: docs[name].take(rows) for name in ROW_KEY}
        yield pa.record_batch(
            columns | {"line": line_numbers, "high": high, "low": low}
        )


def _distinct_references(lines: DataFrame) -> DataFrame:
    return lines.select(*_KEY, "doc_id").distinct()


def _counts(references: DataFrame) -> DataFrame:
    aggregations = count("*").alias("documents"), F.min("doc_id").alias("owner")
    return references.groupBy(*_KEY).agg(*aggregations)


def _repeated_keys(counts: DataFrame) -> DataFrame:
    return counts.where("documents > 1").select(*_KEY, "owner")


def _required_shard_count(counts: DataFrame, shards: int, keys_per_shard: int) -> int:
    """Double ``shards`` until the average shard has at most ``keys_per_shard`` repeated keys."""
    load_factor = math.ceil(_repeated_keys(counts).count() / (shards * keys_per_shard))
    return shards << max(load_factor - 1, 0).bit_length()


def _with_shard(keys: DataFrame, shards: int) -> DataFrame:
    return keys.withColumn("shard", pmod("high", lit(shards)))


def _build_filters(keys: DataFrame) -> DataFrame:
    def build_filter(shard: pa.Table) -> pa.Table:
        cuckoo_filter = CuckooFilter.holding(np.sort(shard["low"].to_numpy()))
        return pa.table({"shard": shard["shard"][:1], "filter": [bytes(cuckoo_filter)]})

    return (
        keys.select("shard", "low")
        .groupBy("shard")
        .applyInArrow(build_filter, _FILTERS_SCHEMA)
    )


def _patch(stored: pa.Table, changes: pa.Table) -> pa.Table:
    """Apply key changes to a shard's filter. Return no rows if a new, larger filter is needed."""
    if not stored.num_rows or not changes.num_rows:
        return stored
    cuckoo_filter = CuckooFilter(stored["filter"][0].as_py())
    keys = changes["low"].to_numpy()
    is_insert = changes["change"].to_numpy() > 0
    cuckoo_filter.delete(keys[~is_insert])
    if not cuckoo_filter.insert(keys[is_insert]):
        return stored.slice(0, 0)
    return pa.table({"shard": stored["shard"], "filter": [bytes(cuckoo_filter)]})


def _probe_filter(lines: pa.Table, stored: pa.Table) -> pa.Table:
    lines = lines.drop_columns(["shard", "part"])
    if not stored.num_rows:
        return lines.slice(0, 0)
    return lines.filter(
        CuckooFilter(stored["filter"][0].as_py()).may_hold(lines["low"].to_numpy())
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), array_size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return when(line_numbers.isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining_lines)
    )
