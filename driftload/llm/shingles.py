"""Build each document's set of word shingles, ordered by ascending document frequency.

There are about as many shingles as words, too many to shuffle as rows, so they are packed into
binary messages:

1. Each task splits its documents into blocks and hash-partitions each block's distinct shingles
   into buckets. A shingle is shuffled once per block, however many documents contain it.
2. Each bucket sums the document frequency of its shingles and returns those of two or more.
3. Each block merges the responses. Shingles unique to one document are only counted, since they
   cannot be in any intersection.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from driftload.llm.arrays import sizes_to_offsets, iter_value_runs, iter_batch_slices

# ``holders`` stores each shingle's document index within the block, or the negated document count
# if several documents in the block contain it. One message per block, the manifest, has
# ``doc_ids``. It lists the block's documents, their set sizes and the holders omitted from the
# other messages, and passes through its bucket unchanged.
_ARRAY_DTYPES = {
    "shingles": "<i8",
    "holders": "<i2",
    "counts": "<i8",
    "doc_ids": "<i8",
    "sizes": "<i8",
}
_MESSAGE_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "block": pa.int64()}
    | dict.fromkeys(_ARRAY_DTYPES, pa.binary())
)
_SETS_SCHEMA = "member long, doc_id long, size long, shared array<long>"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_ranked_shingle_sets(
    docs: DataFrame, width: int, min_shared_fraction: Fraction, buckets: int
) -> DataFrame:
    """Return a unique ``member``, the ``doc_id`` and the shingle set ``size`` per row with an id.

    ``shared`` lists the 64-bit hashes of the shingles that also occur in other rows, rarest first.
    It is null if there are none, or if they make up less than ``min_shared_fraction`` of the set.
    """
    message_schema = from_arrow_schema(_MESSAGE_SCHEMA)
    return (
        docs.select(col("doc_id").cast("long"), "text")
        .where("doc_id IS NOT NULL")
        # Sort so that a retried task produces the same blocks.
        .sortWithinPartitions("doc_id", "text")
        .withColumn("member", monotonically_increasing_id())
        .mapInArrow(partial(_emit_count_requests, width, buckets), message_schema)
        # Hash partitioning on bucket id would give some tasks several buckets and others none.
        .repartitionById(buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(_answer_count_requests, message_schema)
        .groupBy("block")
        .applyInArrow(
            lambda block: _rank_shingles(block, min_shared_fraction), _SETS_SCHEMA
        )
    )


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text, and the text index of each hash.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    produces a single shingle of all its words, and a text with no words produces none.
    """
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.ascii_lower(texts.fill_null("")))
    )
    words = word_lists.flatten().dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    offsets = word_lists.offsets.to_numpy()
    pad_sizes = np.maximum(width - np.diff(offsets), 0)
    padded = np.insert(
        word_hashes[words.indices.to_numpy()], np.repeat(offsets[1:], pad_sizes), 0
    )
    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    offsets = (offsets + sizes_to_offsets(pad_sizes)).tolist()
    has_words = pc.not_equal(pc.list_element(word_lists, 0), "").to_pylist()
    hashes_per_text = [
        np.sort(rolling_hashes[start : end - width + 1 if is_nonempty else start])
        for start, end, is_nonempty in zip(offsets, offsets[1:], has_words)
    ]
    shingles = np.concatenate(hashes_per_text).view(np.int64)
    doc_indices = np.repeat(
        np.arange(len(hashes_per_text), dtype=np.int16), list(map(len, hashes_per_text))
    )
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (
        doc_indices[1:] != doc_indices[:-1]
    )
    return shingles[is_first], doc_indices[is_first]


def _emit_count_requests(
    width: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[rows] for batch in batches for rows in iter_batch_slices(batch["text"])
    ):
        block_id = docs["member"][0].as_py()
        shingles, holders = shingle_hashes(docs["text"], width)
        sorted_hashes = np.sort(shingles)
        duplicates, extra_counts = np.unique(
            sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]],
            return_counts=True,
        )
        is_duplicate = pc.is_in(shingles, pa.array(duplicates)).to_numpy(False)
        manifest = _pack_message(
            xxhash.xxh3_64_intdigest(block_id.to_bytes(8)) % buckets,
            block_id,
            shingles=shingles[is_duplicate],
            holders=holders[is_duplicate],
            doc_ids=docs["doc_id"].to_numpy(),
            sizes=np.bincount(holders, minlength=len(docs)),
        )
        shingles = np.concatenate([shingles[~is_duplicate], duplicates])
        holders = np.concatenate(
            [holders[~is_duplicate], (-1 - extra_counts).astype(np.int16)]
        )
        bucket_ids = (shingles % buckets).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket_ids, kind="stable")
        shingles, holders = shingles[order], holders[order]
        requests = [
            _pack_message(
                bucket, block_id, shingles=shingles[run], holders=holders[run]
            )
            for bucket, run in iter_value_runs(bucket_ids[order])
        ]
        yield pa.RecordBatch.from_pylist([manifest, *requests], _MESSAGE_SCHEMA)


def _answer_count_requests(bucket: pa.Table) -> pa.Table:
    manifests, requests = _split_messages(bucket)
    shingles, holders = _unpack_array(requests, "shingles"), _unpack_array(
        requests, "holders"
    )
    sorted_hashes = np.sort(shingles)
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    shared = pa.array(np.union1d(duplicates, shingles[holders < 0]))
    shared_indices = pc.index_in(shingles, shared).fill_null(-1).to_numpy()
    positions = np.flatnonzero(shared_indices >= 0)
    shingles, holders, shared_indices = (
        shingles[positions],
        holders[positions],
        shared_indices[positions],
    )
    doc_freqs = np.bincount(shared_indices, np.maximum(-holders, 1))[shared_indices]
    request_ends = np.cumsum(
        pc.binary_length(requests["shingles"]).to_numpy() // shingles.itemsize
    )
    block_ids = requests["block"].to_pylist()
    responses = [
        _pack_message(
            0,
            block_ids[row],
            shingles=shingles[run],
            holders=holders[run],
            counts=doc_freqs[run],
        )
        for row, run in iter_value_runs(request_ends.searchsorted(positions, "right"))
    ]
    return pa.Table.from_pylist([*manifests.to_pylist(), *responses], _MESSAGE_SCHEMA)


def _rank_shingles(block: pa.Table, min_shared_fraction: Fraction) -> pa.Table:
    manifest, responses = _split_messages(block)
    shingles, holders, doc_freqs = (
        _unpack_array(responses, name) for name in ("shingles", "holders", "counts")
    )
    single_doc = np.flatnonzero(holders >= 0)
    multi_doc = np.flatnonzero(holders < 0)
    match_indices = pc.index_in(
        _unpack_array(manifest, "shingles"), pa.array(shingles[multi_doc])
    ).to_numpy()
    positions = np.concatenate([single_doc, multi_doc[match_indices]])
    holders = np.concatenate([holders[single_doc], _unpack_array(manifest, "holders")])
    sizes = _unpack_array(manifest, "sizes")
    n_shared = np.bincount(holders, minlength=len(sizes))
    meets_threshold = (
        n_shared * min_shared_fraction.denominator
        >= np.maximum(sizes, 1) * min_shared_fraction.numerator
    )
    positions = positions[meets_threshold[holders]]
    holders = holders[meets_threshold[holders]]
    ranked = shingles[positions][
        np.lexsort((shingles[positions], doc_freqs[positions], holders))
    ]
    offsets = sizes_to_offsets(n_shared * meets_threshold).astype(np.int32)
    return pa.table(
        {
            "member": manifest["block"][0].as_py() + np.arange(len(sizes)),
            "doc_id": _unpack_array(manifest, "doc_ids"),
            "size": sizes,
            "shared": pa.ListArray.from_arrays(
                offsets, ranked, mask=pa.array(~meets_threshold)
            ),
        }
    )


def _pack_message(bucket: int, block_id: int, **arrays: np.ndarray) -> dict:
    packed = {
        name: values.astype(_ARRAY_DTYPES[name]).tobytes()
        for name, values in arrays.items()
    }
    return {"bucket": bucket, "block": block_id} | packed


def _unpack_array(messages: pa.Table, name: str) -> np.ndarray:
    return np.frombuffer(b"".join(messages[name].to_pylist()), _ARRAY_DTYPES[name])


def _split_messages(messages: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split messages into block manifests and count requests or responses."""
    is_manifest = messages["doc_ids"].is_valid()
    return messages.filter(is_manifest), messages.filter(pc.invert(is_manifest))
