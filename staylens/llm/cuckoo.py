"""Cuckoo filters (Fan et al., 2014) over arrays of 64-bit hashes.

A filter has no false negatives and a false positive rate of about 1 in 10,000. Unlike a
Bloom filter it supports deletion, but only of hashes that were actually inserted.
"""

from collections.abc import Mapping
from typing import Self

import numpy as np

from staylens.llm.arrays import lengths_to_offsets, splitmix64

SLOTS_PER_BUCKET = 4
MAX_EVICTIONS = 500
INITIAL_LOAD_FACTOR = 0.7
_FINGERPRINT_DTYPE = np.dtype("<u2")


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    """Return a nonzero 16-bit fingerprint for each hash. Zero is reserved for empty slots."""
    return np.maximum(hashes >> np.uint64(48), 1).astype(_FINGERPRINT_DTYPE)


def _primary_buckets(hashes: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    return hashes.astype(np.int64) & (num_buckets - 1)


def _alternate_buckets(
    buckets: np.ndarray, fingerprints: np.ndarray, num_buckets: int | np.ndarray
) -> np.ndarray:
    """Return each fingerprint's other candidate bucket, given either of the two."""
    return buckets ^ _primary_buckets(
        splitmix64(fingerprints.astype(np.uint64)), num_buckets
    )


def _holds(
    table: np.ndarray,
    hashes: np.ndarray,
    base: int | np.ndarray,
    num_buckets: int | np.ndarray,
) -> np.ndarray:
    fingerprints = _fingerprints(hashes)
    primary = _primary_buckets(hashes, num_buckets)
    slots = np.hstack(
        [
            table[base + primary],
            table[base + _alternate_buckets(primary, fingerprints, num_buckets)],
        ]
    )
    return (slots == fingerprints[:, None]).any(axis=1)


def _first_index_per_bucket(buckets: np.ndarray) -> np.ndarray:
    return np.unique(buckets, return_index=True)[1]


class CuckooFilter:
    """A cuckoo filter with a power-of-two bucket count and four fingerprint slots per bucket."""

    def __init__(self, content: bytes) -> None:
        self._table = (
            np.frombuffer(content, _FINGERPRINT_DTYPE)
            .reshape(-1, SLOTS_PER_BUCKET)
            .copy()
        )

    @classmethod
    def of(cls, hashes: np.ndarray) -> Self:
        """Build a filter containing the given hashes, with spare capacity for more."""
        num_buckets = (
            1 << int(len(hashes) / SLOTS_PER_BUCKET / INITIAL_LOAD_FACTOR).bit_length()
        )
        while not (
            result := cls(
                bytes(num_buckets * SLOTS_PER_BUCKET * _FINGERPRINT_DTYPE.itemsize)
            )
        ).insert(hashes):
            num_buckets *= 2
        return result

    def __bytes__(self) -> bytes:
        return self._table.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        return _holds(self._table, hashes, 0, len(self._table))

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert hashes. Return False if the filter is full, in which case entries are lost and it must be rebuilt."""
        fingerprints = _fingerprints(hashes)
        buckets = _primary_buckets(hashes, len(self._table))
        if np.count_nonzero(self._table) + len(hashes) > self._table.size:
            return False
        rng = np.random.default_rng(0)
        for _ in range(MAX_EVICTIONS):
            if not len(buckets):
                return True
            indices = _first_index_per_bucket(buckets)
            targets = buckets[indices]
            free = self._table[targets] == 0
            slots = np.where(
                free.any(axis=1),
                free.argmax(axis=1),
                rng.integers(SLOTS_PER_BUCKET, size=len(indices)),
            )
            self._table[targets, slots], fingerprints[indices] = (
                fingerprints[indices],
                self._table[targets, slots],
            )
            is_pending = fingerprints != 0
            fingerprints = fingerprints[is_pending]
            buckets = _alternate_buckets(
                buckets[is_pending], fingerprints, len(self._table)
            )
        return False

    def delete(self, hashes: np.ndarray) -> None:
        """Delete previously inserted hashes."""
        fingerprints = _fingerprints(hashes)
        buckets = _primary_buckets(hashes, len(self._table))
        while len(buckets):
            in_bucket = (self._table[buckets] == fingerprints[:, None]).any(axis=1)
            buckets = np.where(
                in_bucket,
                buckets,
                _alternate_buckets(buckets, fingerprints, len(self._table)),
            )
            indices = _first_index_per_bucket(buckets)
            matches = self._table[buckets[indices]] == fingerprints[indices, None]
            if not matches.any(axis=1).all():
                raise KeyError("cannot delete a hash that is not in the filter")
            self._table[buckets[indices], matches.argmax(axis=1)] = 0
            fingerprints = np.delete(fingerprints, indices)
            buckets = np.delete(buckets, indices)


class ShardedFilter:
    """Read-only per-shard filters packed into one array. Lookups in a shard with no filter always return True."""

    def __init__(self, filters: Mapping[int, bytes], shards: int) -> None:
        empty_bucket = bytes(SLOTS_PER_BUCKET * _FINGERPRINT_DTYPE.itemsize)
        buffers = [filters.get(shard, empty_bucket) for shard in range(shards)]
        self._table = np.frombuffer(b"".join(buffers), _FINGERPRINT_DTYPE).reshape(
            -1, SLOTS_PER_BUCKET
        )
        self._sizes = np.array([len(buffer) // len(empty_bucket) for buffer in buffers])
        self._bases = lengths_to_offsets(self._sizes)
        self._is_absent = np.array([shard not in filters for shard in range(shards)])

    def may_contain(self, shards: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return self._is_absent[shards] | _holds(
            self._table, hashes, self._bases[shards], self._sizes[shards]
        )
