"""Convert between Arrow batches and flat NumPy arrays inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text to process at a time, so that task memory does not depend on Spark's batch size.
_SLICE_BYTES = 4 * 2**20


def iter_batch_slices(*texts: pa.Array, max_rows: int = 30_000) -> Iterator[slice]:
    """Yield row slices with a few MB of text each. An oversized row gets its own slice."""
    sizes = sum(
        pc.binary_length(text).fill_null(0).to_numpy().astype(np.int64)
        for text in texts
    )
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + _SLICE_BYTES, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes, dtype=np.int64)])


def iter_value_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(value, slice)`` for each run of equal values in a sorted integer array."""
    bounds = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
    for start, stop in zip(bounds, bounds[1:]):
        if start < stop:
            yield int(values[start]), slice(start, stop)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls count as empty."""
    _, offsets, data = (
        values := texts.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow array from bytes and offsets: the zero-copy inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and their offsets. Nulls count as empty."""
    code_points = np.frombuffer(
        str(flatten_bytes(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    return code_points, sizes_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())


def hash_128(values: Iterable[bytes]) -> np.ndarray:
    """Return the 128-bit hash of each value as a row of two signed 64-bit integers."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, values)), "<i8").reshape(
        -1, 2
    )
