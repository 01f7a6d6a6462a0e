"""Approximate nearest neighbour search by inner product, using multi-probe p-stable LSH.

Every vector is indexed. Vectors are hash-partitioned by id into shards of bounded size, so that
duplicate vectors cannot cause skew, and each block of queries probes every shard's tables. The
candidates are merged and ranked by their exact inner product.

The bucket width is tuned automatically: exact search over all rows gives the ground truth for a
bounded sample of queries, and the smallest width that reaches the target recall is used. Queries
with fewer than k candidates fall back to exact search.

Rows are excluded if their id is null, or their vector is null, all zeros, not of the most common
dimension, or contains a null or non-finite component. Rows are deduplicated by id, keeping the
greatest vector. A query never matches its own id. Ties are broken by the smaller id.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.multiprobe import (
    QUERY_BATCH_SIZE,
    LshHashFamily,
    LshTables,
    MultiProbeConfig,
)
from reelrank.llm.tables import materialize_table
from reelrank.operators.skew import top_n_per_bounded_group

# Approximate per-task limit on vectors, and separately on queries; lower in high dimensions.
MAX_ROWS_PER_TASK = 32_768
MAX_COMPONENTS_PER_TASK = 4 << 20

# Search range for log2 of the bucket width; the augmented vectors have unit norm.
BUCKET_WIDTH_EXPONENT_RANGE = (-6.0, 6.0)
BUCKET_WIDTH_TRIALS = 9

NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchConfig:
    """The number of neighbours, the target recall and the query sample size used for tuning."""

    k: int = 20
    recall: float = 0.96
    sample_queries: int = 200
    probing: MultiProbeConfig = MultiProbeConfig()
    task_rows: int = MAX_ROWS_PER_TASK


def find_nearest_neighbours(
    queries: DataFrame, rows: DataFrame, settings: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the approximate top-k neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding`` columns. The result has ``query_id``, a one-based
    ``rank``, ``vec_id`` and ``score``.
    """
    index = VectorIndex(rows, settings)
    queries = materialize_table(get_valid_vectors(queries, index.dimensions), "queries")
    neighbours = materialize_table(
        index.search(queries, index.fit_family(queries)), "neighbours"
    )

    complete_ids = neighbours.filter(F.col("rank") == settings.k).select(
        F.col("query_id").alias("vec_id")
    )
    incomplete = materialize_table(
        queries.join(complete_ids, "vec_id", "anti"), "short-queries"
    )
    if incomplete.isEmpty():
        return neighbours
    return neighbours.join(
        incomplete, neighbours.query_id == incomplete.vec_id, "anti"
    ).union(index.search(incomplete))


def get_valid_vectors(rows: DataFrame, dimensions: int | None = None) -> DataFrame:
    """Drop invalid rows and deduplicate by id, returning ``vec_id`` and a ``vector`` of doubles."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    if dimensions:
        is_valid &= F.size(vector) == dimensions
    by_id = rows.filter(is_valid).groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.max(vector).alias("vector"))


class VectorIndex:
    """A sharded search index over the materialized valid vectors of a table."""

    def __init__(self, rows: DataFrame, settings: SearchConfig = SearchConfig()):
        valid_vectors = materialize_table(get_valid_vectors(rows), "vectors")
        norm = F.aggregate("vector", F.lit(0.0), F.hypot)
        dimension_stats = valid_vectors.groupBy(F.size("vector").alias("size")).agg(
            F.count("*").alias("rows"), F.max(norm)
        )
        most_common = dimension_stats.orderBy(F.desc("rows"), "size").first()
        self.dimensions, self.size, self.longest = most_common or (1, 0, 1.0)
        self.vectors = valid_vectors.filter(F.size("vector") == self.dimensions)
        self.settings = settings

    def search(
        self, queries: DataFrame, family: LshHashFamily | None = None
    ) -> DataFrame:
        """Return the top-k LSH candidates per query, or the exact top k if ``family`` is None."""
        k, num_queries = self.settings.k, queries.count()
        rows_per_task = min(
            self.settings.task_rows, max(MAX_COMPONENTS_PER_TASK // self.dimensions, 1)
        )
        num_shards = self.size // rows_per_task + 1
        cores_per_shard = (
            queries.sparkSession.sparkContext.defaultParallelism // num_shards
        )
        num_blocks = max(
            num_queries // rows_per_task + 1,
            min(cores_per_shard, num_queries // QUERY_BATCH_SIZE),
        )

        def hash_partition(num_partitions: int) -> Column:
            return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")

        def replicate(num_partitions: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))

        def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
            if len(block) and len(shard):
                results += _top_k_in_shard(block, shard.sort_by("vec_id"), family, k)
            columns = [np.concatenate(column) for column in zip(*results, strict=True)]
            return pa.table(columns, ["query_id", "vec_id", "score"])

        group_keys = ["block", "shard"]
        query_side = queries.select(
            hash_partition(num_blocks), replicate(num_shards), "vec_id", "vector"
        )
        index_side = self.vectors.select(
            replicate(num_blocks), hash_partition(num_shards), "vec_id", "vector"
        )
        query_side, index_side = (
            side.toDF(*group_keys, "vec_id", "vector")
            .repartition(num_blocks * num_shards, *group_keys)
            .groupBy(*group_keys)
            for side in (query_side, index_side)
        )
        candidates = query_side.cogroup(index_side).applyInArrow(
            search_shard, NEIGHBOUR_SCHEMA
        )
        top_k = top_n_per_bounded_group(
            candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )
        return top_k.select("query_id", "rank", "vec_id", "score")

    def fit_family(self, queries: DataFrame) -> LshHashFamily:
        """Return the hash family with the narrowest buckets that meet target recall on a sample."""
        settings = self.settings
        sample = queries.orderBy(F.xxhash64("vec_id", F.lit(1))).limit(
            settings.sample_queries
        )
        sample = materialize_table(sample, "sampled-queries")
        ground_truth = self.search(sample).join(
            sample.toDF("query_id", "query"), "query_id"
        )
        pairs = (
            self.vectors.join(ground_truth, "vec_id")
            .select("query", "vector")
            .toArrow()
        )

        def build_family(exponent: float) -> LshHashFamily:
            return LshHashFamily(
                settings.probing, self.dimensions, self.longest, 2**exponent
            )

        low, high = BUCKET_WIDTH_EXPONENT_RANGE
        if len(pairs):
            unique_queries, query_indices = np.unique(
                _to_matrix(pairs["query"]), axis=0, return_inverse=True
            )
            neighbours = _to_matrix(pairs["vector"])
            for _ in range(BUCKET_WIDTH_TRIALS):
                trial_family = build_family(mid := (low + high) / 2)
                recall = _estimate_recall(
                    trial_family, unique_queries, neighbours, query_indices.ravel()
                )
                low, high = (low, mid) if recall >= settings.recall else (mid, high)
        return build_family(high)


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _estimate_recall(
    family: LshHashFamily,
    queries: np.ndarray,
    neighbours: np.ndarray,
    query_indices: np.ndarray,
) -> float:
    hits = 0
    for i, probes in enumerate(family.probes(queries)):
        slots = family.slots(neighbours[query_indices == i])
        hits += (slots[:, :, None] == probes).any(axis=(1, 2)).sum()
    return hits / len(neighbours)


def _top_k_in_shard(
    block: pa.Table, shard: pa.Table, family: LshHashFamily | None, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    ids = shard["vec_id"].to_numpy()
    vectors = _to_matrix(shard["vector"])
    tables = LshTables(family, vectors) if family else None
    tolerance = 4 * vectors.shape[1] * np.finfo(float).eps * np.abs(vectors).max(axis=0)

    for start in range(0, len(block), QUERY_BATCH_SIZE):
        batch = block.slice(start, QUERY_BATCH_SIZE)
        queries = _to_matrix(batch["vector"])
        probes = family.probes(queries) if family else None
        for i, query_id in enumerate(batch["vec_id"].to_pylist()):
            query = queries[i]
            candidate_indices = tables.candidates(probes[i]) if tables else slice(None)
            candidate_ids = ids[candidate_indices]
            candidates = vectors[candidate_indices]

            # Shortlist with a fast matmul, then sum sequentially so equal vectors get equal scores.
            approx_scores = candidates @ query
            mask = candidate_ids != query_id
            if mask.sum() > k:
                mask &= approx_scores >= np.partition(approx_scores[mask], -k)[
                    -k
                ] - tolerance @ np.abs(query)
            scores = np.cumsum(candidates[mask] * query, axis=1)[:, -1]
            top_k = np.argsort(-scores, kind="stable")[:k]
            yield np.full(len(top_k), query_id), candidate_ids[mask][top_k], scores[
                top_k
            ]
