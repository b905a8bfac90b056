"""A cuckoo filter with vectorized batch insert, lookup and delete.

See Fan, Andersen, Kaminsky and Mitzenmacher, "Cuckoo filter: practically better than Bloom", 2014.
"""

from typing import Self

import numpy as np

_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 500
# Maximum load factor of a new filter, leaving headroom for later inserts.
_INITIAL_LOAD_FACTOR = 0.7
_HASH_MULTIPLIER = 0x9E3779B1


class CuckooFilter:
    """An approximate set of 64-bit hashes, stored as 16-bit fingerprints.

    Lookups have no false negatives and a false positive rate of about 1 in 8,000.
    """

    def __init__(self, content: bytes):
        self._slots = (
            np.frombuffer(content, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()
        )

    @classmethod
    def holding(cls, keys: np.ndarray) -> Self:
        """Build a filter containing ``keys``, doubling its capacity until they all fit."""
        n_buckets = (
            1 << int(len(keys) / _SLOTS_PER_BUCKET / _INITIAL_LOAD_FACTOR).bit_length()
        )
        while not (
            cuckoo_filter := cls(bytes(2 * _SLOTS_PER_BUCKET * n_buckets))
        ).insert(keys):
            n_buckets *= 2
        return cuckoo_filter

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False means the key is definitely absent."""
        tags, buckets = self._places(keys)
        return self._has(buckets, tags) | self._has(self._other(buckets, tags), tags)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys. Return False if they do not fit, which leaves the filter unusable."""
        tags, buckets = self._places(keys)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(tags):
                break
            targets, tag_idx = np.unique(buckets, return_index=True)
            entries = self._slots[targets]
            victim_slot = rng.integers(_SLOTS_PER_BUCKET, size=len(entries))
            slot = np.where(entries.all(axis=1), victim_slot, entries.argmin(axis=1))
            tags[tag_idx], self._slots[targets, slot] = (
                self._slots[targets, slot],
                tags[tag_idx],
            )
            evicted = tags != 0
            tags, buckets = tags[evicted], self._other(buckets, tags)[evicted]
        return not len(tags)

    def delete(self, keys: np.ndarray) -> None:
        """Delete previously inserted keys. Deleting any other key may remove a colliding one."""
        tags, buckets = self._places(keys)
        while len(tags):
            buckets = np.where(
                self._has(buckets, tags), buckets, self._other(buckets, tags)
            )
            if not self._has(buckets, tags).all():
                raise KeyError("A key to be deleted is not in the filter.")
            targets, tag_idx = np.unique(buckets, return_index=True)
            self._slots[
                targets, (self._slots[targets] == tags[tag_idx, None]).argmax(axis=1)
            ] = 0
            tags = np.delete(tags, tag_idx)
            buckets = np.delete(buckets, tag_idx)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's tag (fingerprint) and primary bucket. 0 is reserved for empty slots."""
        return (keys >> 40) % 0xFFFF + 1, keys % len(self._slots)

    def _other(self, buckets: np.ndarray, tags: np.ndarray) -> np.ndarray:
        return buckets ^ (tags * _HASH_MULTIPLIER >> 8) % len(self._slots)

    def _has(self, buckets: np.ndarray, tags: np.ndarray) -> np.ndarray:
        return (self._slots[buckets] == tags[:, None]).any(axis=1)
