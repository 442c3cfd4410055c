"""A minimal perfect hash of byte strings, with vectorized batch lookups.

Built by hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009): keys are hashed into
small buckets, and each bucket stores a *pilot* value that displaces its keys to free slots.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_KEYS_PER_BUCKET = 2
_PILOTS_PER_ATTEMPT = 64
# The 64-bit golden ratio, an odd multiplier that mixes every input bit into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PerfectHash:
    """Maps n distinct ``keys`` to exactly n slots without collisions."""

    def __init__(self, keys: Sequence[bytes]):
        hashes = _hash_keys(keys)
        if not keys or len(np.unique(hashes)) < len(keys):
            raise ValueError("a perfect hash needs at least one key, and no key twice")
        self._size = len(keys)
        self._pilots = np.zeros(len(keys) // _KEYS_PER_BUCKET + 1, np.int64)
        self._place(hashes)
        self._positions = np.argsort(self.slots(keys))
        self._keys = pa.array(keys, pa.binary()).take(self._positions)

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to an arbitrary occupied slot."""
        hashes = _hash_keys(keys)
        pilots = self._pilots[self._buckets(hashes)]
        return np.where(pilots < 0, ~pilots, self._steered(hashes, pilots))

    def find(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return the index of each key in the original keys, or -1 if it is not found."""
        slots = self.slots(keys)
        is_match = pc.equal(self._keys.take(slots), pa.array(keys, pa.binary()))
        return np.where(
            is_match.to_numpy(zero_copy_only=False), self._positions[slots], -1
        )

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(len(self._pilots))).astype(np.int64)

    def _steered(self, hashes: np.ndarray, pilots: np.ndarray) -> np.ndarray:
        mixed = (
            hashes ^ (pilots.astype(np.uint64) * _HASH_MULTIPLIER)
        ) * _HASH_MULTIPLIER
        return (mixed >> np.uint64(32)).astype(np.int64) % self._size

    def _place(self, hashes: np.ndarray) -> None:
        """Assign pilots to the largest buckets first, while most slots are still free.

        Single-key buckets store a remaining slot directly, as its bitwise complement.
        """
        buckets = self._buckets(hashes)
        sizes = np.bincount(buckets, minlength=len(self._pilots))
        bucket_hashes = np.split(hashes[np.argsort(buckets)], np.cumsum(sizes)[:-1])
        is_free = np.ones(self._size, bool)
        for bucket in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            self._pilots[bucket], slots = self._first_fit(
                bucket_hashes[bucket], is_free
            )
            is_free[slots] = False
        self._pilots[sizes == 1] = ~np.flatnonzero(is_free)

    def _first_fit(
        self, hashes: np.ndarray, is_free: np.ndarray
    ) -> tuple[int, np.ndarray]:
        for start in count(0, _PILOTS_PER_ATTEMPT):
            pilots = np.arange(start, start + _PILOTS_PER_ATTEMPT)
            slots = self._steered(hashes, pilots[:, None])
            for row in np.flatnonzero(is_free[slots].all(axis=1)):
                if len(set(slots[row].tolist())) == len(hashes):
                    return pilots[row], slots[row]


def _hash_keys(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))
