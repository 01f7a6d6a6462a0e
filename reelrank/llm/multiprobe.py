"""Multi-probe LSH tables and probe sequences based on Gaussian (2-stable) projections.

See Lv et al., "Multi-Probe LSH" (2007). The hashes are locality-sensitive for Euclidean distance.
To support maximum inner product search, vectors are augmented with one component that gives them
all the same norm, as in Bachrach et al. (2014); queries are padded with a zero.
"""

import heapq
from typing import NamedTuple

import numpy as np

from reelrank.llm.arrays import lengths_to_offsets, concat_ranges

# Each table's buckets are hashed into this many slots.
NUM_HASH_SLOTS = 1 << 17

# Number of vectors hashed per batch.
QUERY_BATCH_SIZE = 256


class MultiProbeConfig(NamedTuple):
    """The number of hash tables, projections per table and buckets probed per table."""

    tables: int = 48
    projections: int = 14
    probes: int = 64
    seed: int = 42


def perturbation_order(num_projections: int, num_probes: int) -> np.ndarray:
    """Return the perturbation sets most likely to reach a neighbour, in order of likelihood.

    Column j represents the query's j-th nearest bucket boundary. A set's cost is the sum of the
    expected squared distances to its boundaries, and a set cannot contain both boundaries of one
    projection. The first set is empty.
    """
    rank = np.arange(1, num_projections + 1)
    near_cost = rank * (rank + 1) / (4 * (num_projections + 1) * (num_projections + 2))
    cost = np.append(near_cost, (1 - rank / (num_projections + 1) + near_cost)[::-1])

    selected, heap = [()], [(cost[0], (0,))]
    while heap and len(selected) < num_probes:
        _, boundaries = heapq.heappop(heap)
        if not any(len(cost) - 1 - boundary in boundaries for boundary in boundaries):
            selected.append(boundaries)
        if (next_boundary := boundaries[-1] + 1) < len(cost):
            for successor in (
                (*boundaries[:-1], next_boundary),
                (*boundaries, next_boundary),
            ):
                heapq.heappush(heap, (cost[list(successor)].sum(), successor))
    return np.array(
        [np.isin(np.arange(len(cost)), boundaries) for boundaries in selected],
        dtype=float,
    )


class LshHashFamily:
    """LSH functions with the given ``bucket_width``, for vectors with norm up to ``max_norm``."""

    def __init__(
        self,
        config: MultiProbeConfig,
        dimensions: int,
        max_norm: float,
        bucket_width: float,
    ):
        rng = np.random.default_rng(config.seed)
        shape = config.tables, config.projections
        self.longest = max(max_norm, np.finfo(float).tiny)
        self.width = bucket_width
        self.directions = rng.standard_normal((dimensions + 1, *shape))
        self.shifts = rng.random(shape)
        self.multipliers = rng.integers(1, NUM_HASH_SLOTS, shape).astype(float)
        self.table_starts = NUM_HASH_SLOTS * np.arange(config.tables)
        self.perturbations = perturbation_order(config.projections, config.probes)

    def slots(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's slot in each table."""
        scaled = vectors / self.longest
        extra_component = np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))
        buckets = np.floor(self._project(scaled, extra_component))
        return (buckets * self.multipliers).sum(axis=2).astype(
            np.int64
        ) % NUM_HASH_SLOTS + self.table_starts

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """Return the slots to probe for each query in each table, most likely first."""
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        scaled /= np.linalg.norm(scaled, axis=1, keepdims=True)
        buckets, fractions = np.divmod(self._project(scaled, np.zeros(len(queries))), 1)

        distance_order = np.argsort(np.minimum(fractions, 1 - fractions), axis=2)
        near_boundary_steps = np.where(
            fractions < 0.5, -self.multipliers, self.multipliers
        )
        steps = np.take_along_axis(near_boundary_steps, distance_order, axis=2)
        hash_deltas = (
            np.concatenate([steps, -steps[..., ::-1]], axis=2) @ self.perturbations.T
        )
        base_hash = (buckets * self.multipliers).sum(axis=2, keepdims=True)
        return (base_hash + hash_deltas).astype(
            np.int64
        ) % NUM_HASH_SLOTS + self.table_starts[:, None]

    def _project(self, scaled: np.ndarray, extra_component: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([scaled, extra_component])
        return np.tensordot(augmented, self.directions, 1) / self.width + self.shifts


class LshTables:
    """The LSH tables that index one shard of vectors."""

    def __init__(self, family: LshHashFamily, vectors: np.ndarray):
        batches = np.array_split(vectors, len(vectors) // QUERY_BATCH_SIZE + 1)
        slots = np.concatenate([family.slots(batch) for batch in batches])
        self.family, self.size = family, len(vectors)
        self.members = (np.argsort(slots, axis=None) // slots.shape[1]).astype(np.int32)
        counts = np.bincount(slots.ravel(), minlength=NUM_HASH_SLOTS * slots.shape[1])
        self.starts = lengths_to_offsets(counts).astype(np.int32)

    def candidates(self, probes: np.ndarray) -> np.ndarray:
        """Return the sorted, distinct indices of the vectors in one query's probed slots."""
        probes = probes.ravel()
        starts = self.starts[probes]
        is_candidate = np.zeros(self.size, dtype=bool)
        is_candidate[
            self.members[concat_ranges(starts, self.starts[probes + 1] - starts)]
        ] = True
        return np.flatnonzero(is_candidate)
