"""Test that LSH nearest-neighbour search achieves high recall and exact scores without a full scan."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm import queries
from reelrank.llm.multiprobe import LshTables, perturbation_order
from reelrank.llm.neighbours import SearchConfig, VectorIndex, find_nearest_neighbours
from reelrank.llm.tables import read_table
from tests.support import collect_sorted_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def recall(neighbours_df, vectors: np.ndarray, k: int) -> float:
    """Validate ranks and scores, then return recall@k against exact search for every 20th vector."""
    neighbours_by_query = {query_id: [] for query_id in range(0, len(vectors), 20)}
    for query_id, rank, vec_id, score in collect_sorted_tuples(neighbours_df):
        assert rank == len(neighbours_by_query[query_id]) + 1
        assert score == pytest.approx(
            vectors[query_id] @ vectors[vec_id], rel=1e-12, abs=1e-12
        )
        neighbours_by_query[query_id].append((-score, vec_id))

    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        assert neighbours == sorted(set(neighbours)) and len(neighbours) == k
        ground_truth = [
            other_id
            for other_id in np.argsort(-vectors @ vectors[query_id])
            if other_id != query_id
        ][:k]
        hits += len(set(ground_truth) & {vec_id for _, vec_id in neighbours})
    return hits / k / len(neighbours_by_query)


def test_buckets_are_probed_in_order_of_expected_distance():
    near_costs = np.array([2, 6, 12]) / 80
    costs = np.append(near_costs, (1 - np.array([1, 2, 3]) / 4 + near_costs)[::-1])
    valid_perturbations = [
        mask for mask in product((0, 1), repeat=6) if not np.dot(mask, mask[::-1])
    ]
    assert perturbation_order(3, 100) @ costs == pytest.approx(
        sorted(np.array(valid_perturbations) @ costs)
    )


def test_recall_across_shards_with_varying_norms(table):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((3000, 24)) * rng.lognormal(0, 0.5, (3000, 1))
    vectors_df = table(VECTOR_SCHEMA, enumerate(vectors.tolist()))
    config = SearchConfig(sample_queries=40, task_rows=1000)
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, config
    )
    assert recall(neighbours_df, vectors, 20) > 0.9


def test_clustered_vectors_produce_small_candidate_sets(table):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((100, 32)).repeat(30, 0) + rng.normal(
        0, 0.3, (3000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = VectorIndex(table(VECTOR_SCHEMA, enumerate(vectors.tolist())))
    queries_df = index.vectors.filter("vec_id % 20 = 0")
    hash_family = index.fit_family(queries_df)
    assert recall(index.search(queries_df, hash_family), vectors, 20) > 0.9
    lsh_tables = LshTables(hash_family, vectors)
    assert (
        np.mean(
            [
                len(lsh_tables.candidates(buckets))
                for buckets in hash_family.probes(vectors[::20])
            ]
        )
        < 300
    )


def test_handles_invalid_vectors_ties_and_fewer_than_k_rows(table):
    valid_rows = [
        (0, [1.0, 0.0]),
        (7, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (5, [-4.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    vectors_df = table(
        VECTOR_SCHEMA,
        [*valid_rows, *enumerate(invalid_vectors, 100), (None, [9.0, 9.0])],
    )
    vectors_df = vectors_df.withColumns(
        {name: F.lit(1) for name in ("vector", "score", "rank", "shard")}
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id = 0 or vec_id >= 100"),
        vectors_df,
        SearchConfig(recall=0.1),
    )
    assert collect_sorted_tuples(neighbours_df) == [
        (0, 1, 3, 2.0),
        (0, 2, 7, 2.0),
        (0, 3, 5, -4.0),
    ]


def test_breaks_ties_between_identical_vectors_by_smallest_id(table):
    vector = np.random.default_rng(2).random(37).tolist()
    vectors_df = table(VECTOR_SCHEMA, [(vec_id, vector) for vec_id in range(500)])
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id = 2"), vectors_df, SearchConfig(k=4, task_rows=200)
    )
    assert [row[2] for row in collect_sorted_tuples(neighbours_df)] == [0, 1, 3, 4]


def test_empty_input_returns_no_neighbours(table):
    assert find_nearest_neighbours(
        table(VECTOR_SCHEMA, []), table(VECTOR_SCHEMA, [])
    ).isEmpty()


def test_recall_on_sample_embeddings(spark, small_folder):
    rows = read_table(spark, small_folder, "embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    assert recall(queries.embedding_neighbours(spark, small_folder), vectors, 20) >= 0.9
