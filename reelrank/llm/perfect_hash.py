"""A minimal perfect hash over byte strings, built with the hash-and-displace algorithm.

See Belazzougui, Botelho and Dietzfelbinger, "Hash, Displace, and Compress" (2009).
"""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm.arrays import get_bytes_and_offsets, combine_hashes, hash_spans

KEYS_PER_BUCKET = 2


class PerfectHash:
    """Maps each of n distinct keys to a unique slot in ``[0, n)`` that stores its value.

    A key's hash selects a bucket. A multi-key bucket stores a seed that rehashes its keys to free
    slots; a single-key bucket stores its slot directly, encoded as a negative number.
    """

    def __init__(self, keys: pa.Array, values: np.ndarray):
        hashes = _hash_keys(keys)
        if not len(keys) or len(np.unique(hashes)) < len(keys):
            raise ValueError(
                "A perfect hash needs at least one key, and all keys distinct."
            )
        self.size = len(keys)
        self.seeds = np.zeros(self.size // KEYS_PER_BUCKET + 1, dtype=np.int64)
        self._displace(hashes)
        slot_order = np.argsort(self.slots(keys))
        self.keys = keys.take(slot_order)
        self.values = values[slot_order]

    def slots(self, keys: pa.Array) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to an arbitrary occupied slot."""
        hashes = _hash_keys(keys)
        seeds = self.seeds[self._buckets(hashes)]
        return np.where(seeds < 0, ~seeds, self._scatter(hashes, seeds.view(np.uint64)))

    def get(self, keys: pa.Array, default: int) -> np.ndarray:
        """Return the value of each key, or ``default`` for keys that are not in the table."""
        slots = self.slots(keys)
        is_match = pc.equal(self.keys.take(slots), keys).to_numpy(zero_copy_only=False)
        return np.where(is_match, self.values[slots], default)

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(len(self.seeds))).view(np.int64)

    def _scatter(self, hashes: np.ndarray, seeds: np.ndarray | np.uint64) -> np.ndarray:
        return (combine_hashes(hashes, seeds) % np.uint64(self.size)).view(np.int64)

    def _displace(self, hashes: np.ndarray) -> None:
        """Find a collision-free seed per bucket, largest first, batching buckets of equal size."""
        buckets = self._buckets(hashes)
        bucket_sizes = np.bincount(buckets)[buckets]
        occupied = np.zeros(self.size, dtype=bool)
        for size in range(bucket_sizes.max(), 1, -1):
            pending = np.flatnonzero(bucket_sizes == size)
            for seed in count(1):
                if not len(pending):
                    break
                slots = self._scatter(hashes[pending], np.uint64(seed))
                collisions = occupied[slots] | (np.bincount(slots)[slots] > 1)
                placed = ~np.isin(buckets[pending], buckets[pending[collisions]])
                occupied[slots[placed]] = True
                self.seeds[buckets[pending[placed]]] = seed
                pending = pending[~placed]
        self.seeds[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~occupied)


def _hash_keys(keys: pa.Array) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(keys)
    return hash_spans(data, offsets[:-1], np.diff(offsets))
