"""Minimal perfect hashing of byte strings using the hash-and-displace algorithm."""

from collections.abc import Sequence

import numpy as np
import xxhash

from kerbline.functions.vectors import register_pickle_by_value
from kerbline.llm.arrays import mix64

register_pickle_by_value(__name__)


class PerfectHash:
    """Maps n distinct keys to slots 0 to n - 1 without collisions. Unknown keys map to an arbitrary slot.

    Keys are hashed into n buckets. Each bucket stores one integer: the seed that maps all its keys to
    free slots or, for a single-key bucket, the bitwise complement of the slot itself.
    """

    def __init__(self, keys: Sequence[bytes]):
        hashes, self._size = _hash_keys(keys), len(keys)
        if not keys or len(np.unique(hashes)) < len(keys):
            raise ValueError("a perfect hash needs one or more distinct keys")
        self._codes = np.zeros(self._size, np.int32)
        buckets = self._buckets(hashes)
        bucket_sizes = np.bincount(buckets)[buckets]
        is_free = np.ones(self._size, bool)
        for size in range(bucket_sizes.max(), 1, -1):
            key_indices = np.flatnonzero(bucket_sizes == size)
            self._place(
                hashes[key_indices[buckets[key_indices].argsort()]].reshape(-1, size),
                is_free,
            )
        self._codes[buckets[bucket_sizes == 1]] = ~np.flatnonzero(is_free)

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return the slot of each key. To test membership, compare with the key stored in that slot."""
        hashes = _hash_keys(keys)
        codes = self._codes[self._buckets(hashes)]
        return np.where(
            codes < 0, ~codes, self._displaced(hashes, codes.astype(np.uint64))
        )

    def _place(self, pending: np.ndarray, is_free: np.ndarray) -> None:
        """Try successive seeds on equal-sized buckets (one row of hashes each) until all map to free slots."""
        seed = 0
        while len(pending):
            slots = self._displaced(pending, np.uint64(seed))
            can_place = (is_free[slots] & (np.bincount(slots.ravel())[slots] == 1)).all(
                axis=1
            )
            self._codes[self._buckets(pending[can_place, 0])] = seed
            is_free[slots[can_place]] = False
            pending, seed = pending[~can_place], seed + 1

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % self._size).astype(np.int64)

    def _displaced(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return self._buckets(mix64(hashes + seeds))


def _hash_keys(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
