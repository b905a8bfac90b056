"""Fingerprint and compare texts using polynomial prefix hashes.

The hash of any span is derived from two entries of the prefix array, so spans can be compared in
constant time and match lengths found by binary search. Two 32-bit prime moduli give an accidental
collision probability of about 1 in 2^64. The hashes do not resist deliberately crafted collisions.

All public functions are row-wise column expressions: they need no shuffle and are unaffected by
ids, duplicate rows or other columns. Null text is treated as empty, texts are never truncated, and
offsets are zero-based and measured in code points.
"""

from collections.abc import Callable
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from driftload.llm.arrays import flatten_code_points, iter_batch_slices

_PRIMES = (4_294_967_291, 4_294_967_279)
_BASES = (2_654_435_761, 2_246_822_519)
_MODULI = np.array(_PRIMES, np.uint64)[:, None]
# A sum of this many (code point * power) terms fits in 64 bits without modular reduction.
_BLOCK_SIZE = 2048

_COMPARISON_SCHEMA = (
    "fingerprint string, other_fingerprint string, common_prefix long, common_suffix long, "
    "likeness double"
)


def fingerprint(text: Column | str) -> Column:
    """Encode a text's length and hash as 24 hex digits. Equal texts have equal fingerprints."""
    return _apply_prefix_hash_udf(PrefixHashes.fingerprints, "string", [text])


def compare(text: Column | str, other: Column | str) -> Column:
    """Return a struct of ``fingerprint``, ``other_fingerprint`` and similarity metrics.

    ``common_prefix`` and ``common_suffix`` are the non-overlapping lengths of the shared prefix and
    suffix. ``likeness`` is the fraction of the longer text they cover. It is 1 only for equal
    texts, including two empty ones.
    """
    return _apply_prefix_hash_udf(_compare, _COMPARISON_SCHEMA, [text, other])


def spans_equal(
    text: Column | str,
    start: Column,
    other: Column | str,
    other_start: Column,
    length: Column,
) -> Column:
    """Test two spans for equality; false for a null offset or length, or an out-of-bounds span."""

    def compare_spans(one, two, start_one, start_two, size):
        in_bounds = (size >= 0) & (
            size <= np.minimum(one.room(start_one), two.room(start_two))
        )
        start_one = start_one * in_bounds
        start_two = start_two * in_bounds
        size = size * in_bounds
        return pa.array(in_bounds & one.matches(start_one, two, start_two, size))

    return _apply_prefix_hash_udf(
        compare_spans, "boolean", [text, other], [start, other_start, length]
    )


def longest_common_extension(
    text: Column | str, start: Column, other: Column | str, other_start: Column
) -> Column:
    """Return the match length from the given offsets, or 0 if either is null or out of bounds."""

    def compute_extension(one, two, start_one, start_two):
        limit = np.maximum(np.minimum(one.room(start_one), two.room(start_two)), 0)
        start_one, start_two = start_one * (limit > 0), start_two * (limit > 0)
        return pa.array(
            _longest(limit, lambda size: one.matches(start_one, two, start_two, size))
        )

    return _apply_prefix_hash_udf(
        compute_extension, "long", [text, other], [start, other_start]
    )


class PrefixHashes:
    """Prefix hash arrays for a batch of texts. Methods take and return one value per text."""

    def __init__(self, texts: pa.Array):
        code_points, offsets = flatten_code_points(texts)
        self._starts = offsets[:-1]
        self.lengths = np.diff(offsets)
        n_blocks = len(code_points) // _BLOCK_SIZE + 1
        coefficients = np.zeros((n_blocks, _BLOCK_SIZE), np.uint32)
        coefficients.reshape(-1)[1 : len(code_points) + 1] = code_points + 1
        self._within = coefficients * _powers(1, _BLOCK_SIZE)[:, None, :]
        np.cumsum(self._within, axis=2, out=self._within)
        self._block_powers = _powers(_BLOCK_SIZE, n_blocks)
        block_totals = self._within[:, :, -1] % _MODULI * self._block_powers % _MODULI
        self._before = (np.cumsum(block_totals, axis=1) - block_totals) % _MODULI
        self._inverses = _powers(-1, _BLOCK_SIZE)
        self._block_inverses = _powers(-_BLOCK_SIZE, n_blocks)

    def span(self, start: np.ndarray | int, length: np.ndarray) -> np.ndarray:
        """Return the position-independent hash of a span modulo each prime."""
        flat_start = self._starts + start
        block, offset = np.divmod(flat_start, _BLOCK_SIZE)
        inverse_power = (
            self._block_inverses[:, block] * self._inverses[:, offset] % _MODULI
        )
        value = (
            self._prefix(flat_start + length) + _MODULI - self._prefix(flat_start)
        ) % _MODULI
        return value * inverse_power % _MODULI

    def matches(self, start, other: "PrefixHashes", other_start, length) -> np.ndarray:
        """Return whether each text's span equals the corresponding span in ``other``."""
        return (self.span(start, length) == other.span(other_start, length)).all(axis=0)

    def room(self, start: np.ndarray) -> np.ndarray:
        """Return the number of code points remaining from ``start``; negative if out of bounds."""
        return np.where(start < 0, -1, self.lengths - start)

    def fingerprints(self) -> pa.Array:
        """Return the length and both hashes of each full text as a hex string."""
        parts = zip(self.lengths.tolist(), *self.span(0, self.lengths).tolist())
        return pa.array(
            [f"{size:08x}{h1:08x}{h2:08x}" for size, h1, h2 in parts], pa.string()
        )

    def _prefix(self, end: np.ndarray) -> np.ndarray:
        block, offset = np.divmod(end, _BLOCK_SIZE)
        partial_sum = (
            self._within[:, block, offset] % _MODULI * self._block_powers[:, block]
        )
        return (self._before[:, block] + partial_sum) % _MODULI


def _powers(step: int, count: int) -> np.ndarray:
    """Return each base raised to 0, ``step``, 2 * ``step`` and so on, modulo its prime."""

    def compute_powers(base: int, prime: int) -> list[int]:
        factors = repeat(pow(base, step, prime), count - 1)
        return list(
            accumulate(factors, lambda power, factor: power * factor % prime, initial=1)
        )

    return np.array(list(map(compute_powers, _BASES, _PRIMES)), np.uint64)


def _longest(
    max_length: np.ndarray, predicate: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Binary search for each row's greatest length up to ``max_length`` satisfying ``predicate``."""
    low, high = np.zeros_like(max_length), max_length
    while (low < high).any():
        middle = (low + high + 1) // 2
        is_match = predicate(middle)
        low = np.where(is_match, middle, low)
        high = np.where(is_match, high, middle - 1)
    return low


def _compare(one: PrefixHashes, two: PrefixHashes) -> pa.Array:
    min_len = np.minimum(one.lengths, two.lengths)
    max_len = np.maximum(one.lengths, two.lengths)
    prefix = _longest(min_len, lambda size: one.matches(0, two, 0, size))
    suffix = _longest(
        min_len - prefix,
        lambda size: one.matches(one.lengths - size, two, two.lengths - size, size),
    )
    similarity = np.divide(
        prefix + suffix, max_len, out=np.ones(len(max_len)), where=max_len > 0
    )
    names = [field.split()[0] for field in _COMPARISON_SCHEMA.split(",")]
    fields = [one.fingerprints(), two.fingerprints(), prefix, suffix, similarity]
    return pa.StructArray.from_arrays(fields, names)


def _apply_prefix_hash_udf(
    func: Callable, result_type: str, text_cols: list, int_cols: list = ()
) -> Column:
    """Apply ``func`` in an Arrow UDF to the prefix hashes of ``text_cols`` and to ``int_cols``.

    Null integers are passed as -1.
    """

    def process_batch(*columns: pa.Array) -> pa.Array:
        text_arrays = columns[:n_text_cols]
        int_arrays = columns[n_text_cols:]
        results = [
            func(
                *(PrefixHashes(column[row_slice]) for column in text_arrays),
                *(column[row_slice].fill_null(-1).to_numpy() for column in int_arrays),
            )
            for row_slice in iter_batch_slices(*text_arrays)
        ]
        return pa.concat_arrays(results)

    n_text_cols = len(text_cols)
    return arrow_udf(process_batch, result_type)(
        *text_cols, *(col.cast("long") for col in int_cols)
    )
