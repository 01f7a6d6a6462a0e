"""Test SimHash fingerprints, the trie join and near-duplicate groups against a brute-force reference."""

import random
import re

import numpy as np
import pytest
import xxhash

from reelrank.llm import queries, simhash
from reelrank.llm.components import find_connected_components
from reelrank.llm.hamming_trie import (
    block_starts,
    label_components,
    error_budgets,
    find_spanning_edges,
)
from reelrank.llm.tables import read_table
from tests.llm.corpus import (
    in_order,
    lower_ascii,
    make_edge_case_documents,
    split_words,
    words,
)
from tests.support import get_physical_plan, collect_sorted_tuples


def reference_fingerprint(text: str | None) -> int:
    tokens = split_words(lower_ascii(text))
    shingles = (
        [tokens[i : i + 4] for i in range(max(len(tokens) - 3, 1))] if tokens else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def groups_of(nodes, edges) -> set[frozenset]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return set(map(frozenset, components.values()))


def reference_groups(fingerprints, max_distance: int) -> set[frozenset]:
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (a ^ b).bit_count() <= max_distance
    ]
    return groups_of(fingerprints, edges)


def reference_components(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    min_doc_ids = {}
    for group in reference_groups(
        {fingerprint for _, fingerprint in doc_fingerprints}, 4
    ):
        doc_ids = [
            doc_id
            for doc_id, fingerprint in doc_fingerprints
            if fingerprint in group and doc_id is not None
        ]
        min_doc_ids.update(dict.fromkeys(group, min(doc_ids, default=None)))
    return [
        (doc_id, fingerprint, min_doc_ids[fingerprint])
        for doc_id, fingerprint in doc_fingerprints
    ]


def generate_nearby_fingerprints(
    seed: int, count: int, max_bit_flips: int
) -> list[int]:
    """Flip a few bits of earlier fingerprints to generate many pairs at the Hamming distance threshold."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, 2**63]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_bit_flips))
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if rng.random() < 0.9
            else rng.getrandbits(64)
        )
    return sorted(set(fingerprints))


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_single_trie_with_full_error_budget_finds_all_groups(distance):
    fingerprints = generate_nearby_fingerprints(distance, 500, distance + 2)
    roots = label_components(np.array(fingerprints, np.uint64), np.full(65, distance))
    edges = [
        (fingerprint, fingerprints[root])
        for fingerprint, root in zip(fingerprints, roots, strict=True)
    ]
    assert groups_of(fingerprints, edges) == reference_groups(fingerprints, distance)


def test_four_bit_differences_fit_error_budget_of_at_least_one_rotation():
    rng = random.Random(0)
    budgets = {rotation: error_budgets(4, rotation) for rotation in block_starts(4)}
    for _ in range(3000):
        bits = rng.sample(range(64), 4)
        depths = {
            rotation: sorted((bit - rotation) % 64 + 1 for bit in bits)
            for rotation in budgets
        }
        assert any(
            all(
                budgets[rotation][depth] >= errors
                for errors, depth in enumerate(depths[rotation], 1)
            )
            for rotation in budgets
        )


@pytest.mark.parametrize("task_rows", [100_000, 120])
def test_trie_join_finds_all_groups_regardless_of_partition_depth(table, task_rows):
    fingerprints = generate_nearby_fingerprints(5, 700, 6)
    fingerprints_df = table(
        "fingerprint long",
        [(to_signed_int64(fingerprint),) for fingerprint in fingerprints],
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_spanning_edges(fingerprints_df, 4, task_rows).collect()
    ]
    assert groups_of(fingerprints, edges) == reference_groups(fingerprints, 4)


def test_dense_cluster_does_not_emit_all_pairs(table):
    edges = find_spanning_edges(
        table("fingerprint long", [(fingerprint,) for fingerprint in range(4096)]), 4
    )
    edges = edges.collect()
    assert len(edges) <= 5 * 4096
    assert len(groups_of(range(4096), edges)) == 1


def test_connected_components_of_chain_and_star_graphs(table):
    chain = random.Random(2).sample(range(-10, 10), 20)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(100, 130)),
    ]
    roots = collect_sorted_tuples(
        find_connected_components(table("a long, b long", [*edges, (77, 77), edges[0]]))
    )
    expected = [(node, -10) for node in range(-9, 10)] + [
        (n, 100) for n in (*range(101, 130), 500)
    ]
    assert roots == expected


def test_handles_exact_duplicates_near_duplicates_and_edge_cases(documents):
    tokens = words("original", 1500)
    rows = make_edge_case_documents()
    for i in range(30):
        tokens[50 * i] = "edited"
        rows.append((100 - i, " ".join(tokens)))
    rows += [(200 + i, "The SAME\ttext in a third of all rows") for i in range(25)]
    rows += [
        (300, "the same text in a third of all rows"),
        (301, "école"),
        (302, "École"),
    ]

    expected = reference_components(rows)
    actual = collect_sorted_tuples(simhash.find_near_duplicate_groups(documents(rows)))
    assert actual == in_order(
        (doc_id, to_signed_int64(fingerprint), min_doc_id)
        for doc_id, fingerprint, min_doc_id in expected
    )

    deduplicated_df = simhash.drop_near_duplicates(documents(rows))
    min_doc_ids = {fingerprint: min_doc_id for _, fingerprint, min_doc_id in expected}
    expected_ids = [
        (min_doc_ids[min(group)],) for group in reference_groups(min_doc_ids, 4)
    ]
    assert collect_sorted_tuples(deduplicated_df.select("doc_id")) == in_order(
        expected_ids
    )
    assert set(collect_sorted_tuples(deduplicated_df)) <= set(
        collect_sorted_tuples(documents(rows))
    )


def test_deduplicates_rows_before_shuffling_text(documents, nothing_is_small):
    deduplicated_df = simhash.drop_near_duplicates(
        documents([(1, "again")] * 50 + [(2, "another text")])
    )
    plan_above_scan, _, _ = get_physical_plan(deduplicated_df).partition("Scan")
    operators = re.findall("Join|Aggregate|Exchange", plan_above_scan)
    assert operators == ["Join", "Aggregate", "Exchange", "Aggregate"]
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "text")) == [
        (1, "again"),
        (2, "another text"),
    ]


def test_empty_input_returns_no_groups(documents):
    assert simhash.find_near_duplicate_groups(documents([])).isEmpty()


def test_sample_document_groups_match_reference(spark, tiny_folder):
    rows = (
        read_table(spark, tiny_folder, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", min_doc_id)
        for doc_id, fingerprint, min_doc_id in reference_components(rows)
    ]
    assert collect_sorted_tuples(
        queries.simhash_groups(spark, tiny_folder)
    ) == in_order(expected)
