"""Pack tokenized documents into training sequences, splitting only those too long to fit in one."""

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    flatten,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from driftload.llm.arrays import sizes_to_offsets, iter_batch_slices
from driftload.llm.bin_completion import pack
from driftload.llm.byte_tokens import ByteTokenizer
from driftload.llm.frames import ROW_KEY, select_keyed_texts, materialize

_PIECE_KEY = [*ROW_KEY, "piece"]
_PIECES_SCHEMA = (
    "doc_id long, text_hash long, piece int, start long, length long, ids_crc32 long"
)
_PLACEMENTS_SCHEMA = (
    f"{_PIECES_SCHEMA}, sequence_id long, offset long, is_loose boolean"
)
# Each shard marks its least-filled sequences for repacking, up to this fraction of its pieces.
_LOOSE_SHARE = 1 / 8


@dataclass(frozen=True)
class Packer:
    """Packs documents into sequences of at most ``capacity`` tokens.

    Each document is encoded with the ``tokenizers`` file at ``tokenizer_path`` and terminated with
    ``end_id``. Longer documents are split into pieces of ``capacity``; the first may be shorter.

    Packing shuffles only piece lengths, not tokens. Pieces are hash-partitioned into shards of
    about ``pieces_per_shard``, so each shard reflects the corpus's length distribution. Each shard
    is packed by bin completion, trying up to ``effort`` completions per piece to improve on best
    fit. The least-filled sequences of all shards are then repacked together if that yields fewer.

    A null or empty text becomes the single token ``end_id``, and texts are never truncated. Rows
    are deduplicated by id and text. All remaining rows are packed, including those with a null id.
    Pieces of equal length are placed in id order. Empty input gives empty output.
    """

    tokenizer_path: str
    capacity: int = 2048
    end_id: int = 0
    pieces_per_shard: int = 8192
    effort: int = 2

    def placements(self, docs: DataFrame) -> DataFrame:
        """Return one row per piece, keeping only ``doc_id`` from the input columns.

        ``piece`` is the 0-based piece index and ``start`` is its token offset in the document.
        These are followed by ``length``, ``ids_crc32`` (a checksum of its little-endian 32-bit
        token ids), ``sequence_id`` and the piece's ``offset`` in that sequence.
        """
        return self._placed(self._pieces(docs, with_ids=False)).drop("text_hash")

    def sequences(self, docs: DataFrame) -> DataFrame:
        """Return each ``sequence_id`` with its ``ids`` and per-piece ``doc_ids`` and ``offsets``.

        The offsets mark document boundaries so that a trainer can mask cross-document attention.
        """
        pieces = materialize(self._pieces(docs, with_ids=True))
        placements = self._placed(pieces.drop("ids")).select(
            struct(*_PIECE_KEY).alias("key"), "sequence_id", "offset"
        )
        sorted_pieces = sort_array(collect_set(struct("offset", "doc_id", "ids")))
        return (
            pieces.join(
                placements.hint("shuffle_hash"), struct(*_PIECE_KEY) == col("key")
            )
            .groupBy("sequence_id")
            .agg(sorted_pieces.alias("pieces"))
            .select(
                "sequence_id",
                flatten("pieces.ids").alias("ids"),
                col("pieces.doc_id").alias("doc_ids"),
                col("pieces.offset").alias("offsets"),
            )
        )

    def _pieces(self, docs: DataFrame, with_ids: bool) -> DataFrame:
        tokenizer = ByteTokenizer(Path(self.tokenizer_path).read_text(encoding="utf-8"))
        schema = f"{_PIECES_SCHEMA}, ids array<int>" if with_ids else _PIECES_SCHEMA
        split_docs = partial(
            _split_into_pieces, capacity=self.capacity, end_id=self.end_id
        )

        def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch_slice in (
                batch[rows]
                for batch in batches
                for rows in iter_batch_slices(batch["text"])
            ):
                pieces = split_docs(batch_slice, tokenizer.encode(batch_slice["text"]))
                yield pieces if with_ids else pieces.drop_columns(["ids"])

        return select_keyed_texts(docs).mapInArrow(tokenize, schema)

    def _placed(self, pieces: DataFrame) -> DataFrame:
        return self._packed(materialize(pieces.distinct()), first_shard=0).drop(
            "is_loose"
        )

    def _packed(self, pieces: DataFrame, first_shard: int) -> DataFrame:
        num_shards = math.ceil(pieces.count() / self.pieces_per_shard) or 1
        shard = (
            pmod(xxhash64(lit(first_shard), *_PIECE_KEY), lit(num_shards)) + first_shard
        )
        pack_shard = partial(_place, capacity=self.capacity, effort=self.effort)
        by_shard = pieces.withColumn("shard", shard).groupBy("shard")
        placements = materialize(
            by_shard.applyInArrow(lambda table: pack_shard(table), _PLACEMENTS_SCHEMA)
        )
        if num_shards == 1:
            return placements
        underfilled = placements.where("is_loose")
        repacked = self._packed(
            underfilled.select(*pieces.columns), first_shard + num_shards
        )
        if (
            repacked.where("offset = 0").count()
            >= underfilled.where("offset = 0").count()
        ):
            return placements
        return placements.where("NOT is_loose").union(repacked)


def _split_into_pieces(
    docs: pa.RecordBatch, encoded: pa.Array, capacity: int, end_id: int
) -> pa.RecordBatch:
    offsets = encoded.offsets.to_numpy().astype(np.int64)
    ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype("<i4")
    num_full_pieces, remainder = np.divmod(np.diff(offsets), capacity)
    rows = np.repeat(np.arange(len(docs)), num_full_pieces + 1)
    piece_index = np.arange(len(rows)) - sizes_to_offsets(num_full_pieces + 1)[rows]
    end = remainder[rows] + 1 + piece_index * capacity
    start = np.maximum(end - capacity, 0)
    bounds = sizes_to_offsets(end - start)
    return pa.record_batch(
        {name: docs[name].take(rows) for name in ROW_KEY}
        | {"piece": piece_index.astype(np.int32), "start": start, "length": end - start}
        | {"ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])]}
        | {"ids": pa.ListArray.from_arrays(bounds.astype(np.int32), ids)}
    )


def _place(shard: pa.Table, capacity: int, effort: int) -> pa.Table:
    pieces = shard.drop_columns(["shard"]).sort_by(
        [(key, "descending") for key in _PIECE_KEY]
    )
    lengths = pieces["length"].to_pylist()
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    is_loose = np.zeros(len(lengths), bool)
    repack_budget = len(lengths) * _LOOSE_SHARE
    bins = sorted(pack(lengths, capacity, effort * len(lengths)), key=sum)
    for sequence_id, sizes in enumerate(bins, start=shard["shard"][0].as_py() << 32):
        rows = [rows_by_length[size].pop() for size in sizes]
        sequence_ids[rows], offsets[rows] = sequence_id, sizes_to_offsets(sizes)[:-1]
        repack_budget -= len(sizes)
        is_loose[rows] = repack_budget >= 0 and sum(sizes) < capacity
    placement_columns = {
        "sequence_id": sequence_ids,
        "offset": offsets,
        "is_loose": is_loose,
    }
    return pa.table(dict(zip(pieces.column_names, pieces.columns)) | placement_columns)
