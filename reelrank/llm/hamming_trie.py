"""Hamming-distance self-join of 64-bit fingerprints using a binary trie.

The join traverses pairs of trie nodes, counting the bits in which they differ, and prunes a pair
as soon as the count exceeds its error budget. Spark expands each pair until its fingerprints fit
in one task, regardless of data skew, and the task finishes the traversal locally.

The error budget grows with depth. Split the 64 bits into ``distance + 1`` blocks: for any two
fingerprints within the distance, there is a cyclic rotation of the blocks in which the first j
blocks have fewer than j mismatches, for every j (the cycle lemma). Building one trie per rotation
and allowing one more mismatch per block therefore finds every edge, while pruning near the root,
where it saves the most work.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.tables import get_shuffle_partitions, materialize_table

FINGERPRINT_BITS = 64

# Maximum fingerprints joined per task. Spark splits larger node pairs, LEVELS_PER_STEP trie levels
# at a time.
ROWS_PER_TASK = 200_000
LEVELS_PER_STEP = 4

# Maximum node pairs a task expands at once. Expanding them depth-first bounds memory usage.
MAX_FRONTIER_SIZE = 1 << 16

NODE_PAIR_COLUMNS = ("rotation", "depth", "left", "right")


def block_starts(distance: int) -> list[int]:
    """Return each block's starting bit offset, counted from the most significant bit."""
    if not 0 <= distance < FINGERPRINT_BITS // 2:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}.")
    return [block * FINGERPRINT_BITS // (distance + 1) for block in range(distance + 1)]


def error_budgets(distance: int, rotation: int) -> list[int]:
    """Return the mismatches allowed per prefix length (0-64) after rotating left to a block start."""
    rotated_starts = [
        (start - rotation) % FINGERPRINT_BITS for start in block_starts(distance)
    ]
    return [
        sum(0 < start < depth for start in rotated_starts)
        for depth in range(FINGERPRINT_BITS + 1)
    ]


def find_spanning_edges(
    fingerprints: DataFrame, distance: int, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``distance``.

    ``fingerprints`` must have one row per distinct ``fingerprint``. Each task emits a spanning
    forest instead of all matching pairs, so it outputs no more edges for a dense cluster than the
    cluster has members.
    """
    rotations = block_starts(distance)
    num_groups = max(
        2 * fingerprints.count() / rows_per_task,
        get_shuffle_partitions(fingerprints.sparkSession),
        2,
    )
    depth = min(math.ceil(math.log2(num_groups)), FINGERPRINT_BITS // len(rotations))

    exploded = fingerprints.select(
        "fingerprint", F.explode(F.lit(rotations)).alias("rotation")
    )
    rotated = _rotate_left(F.col("fingerprint"), F.col("rotation"))
    prefix = F.shiftrightunsigned(rotated, FINGERPRINT_BITS - depth)
    rows = exploded.select("rotation", F.lit(depth), prefix, prefix, rotated).toDF(
        *NODE_PAIR_COLUMNS, "value"
    )

    task_inputs = []
    while depth < FINGERPRINT_BITS:
        oversized = (
            rows.groupBy(*NODE_PAIR_COLUMNS)
            .count()
            .filter(F.col("count") > rows_per_task)
        )
        oversized = materialize_table(oversized.drop("count"), "crowded-nodes")
        if oversized.isEmpty():
            break
        task_inputs.append(rows.join(oversized, list(NODE_PAIR_COLUMNS), "anti"))
        levels = min(LEVELS_PER_STEP, FINGERPRINT_BITS - depth)
        rows = _expand_node_pairs(
            rows.join(oversized, list(NODE_PAIR_COLUMNS), "semi"),
            depth,
            levels,
            distance,
        )
        depth += levels

    def join_node_pair(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        rotation, _, left, right = (part.as_py() for part in key)
        values = np.sort(group["value"].to_numpy().view(np.uint64))
        roots = label_components(
            values, np.array(error_budgets(distance, rotation)), across=left != right
        )
        non_roots = np.flatnonzero(roots != np.arange(len(values)))
        unrotated = values >> np.uint64(rotation) | values << np.uint64(
            -rotation % FINGERPRINT_BITS
        )
        signed = unrotated.view(np.int64)
        return pa.table({"a": signed[non_roots], "b": signed[roots[non_roots]]})

    grouped = reduce(DataFrame.unionByName, task_inputs, rows).groupBy(
        *NODE_PAIR_COLUMNS
    )
    return grouped.applyInArrow(join_node_pair, "a long, b long")


def _rotate_left(value: Column, bits: Column) -> Column:
    wrapped = F.call_function("shiftrightunsigned", value, FINGERPRINT_BITS - bits)
    return F.call_function("shiftleft", value, bits).bitwiseOR(wrapped)


def _expand_node_pairs(
    rows: DataFrame, depth: int, levels: int, distance: int
) -> DataFrame:
    """Expand node pairs into the pairs of non-empty descendants that are within the error budget."""
    parent = F.shiftrightunsigned("value", FINGERPRINT_BITS - depth)
    other_parent = F.when(parent == F.col("left"), F.col("right")).otherwise(
        F.col("left")
    )
    first_descendant = F.shiftleft(other_parent, levels)
    budget_entries = [
        F.lit(entry)
        for rotation in block_starts(distance)
        for entry in (rotation, error_budgets(distance, rotation)[depth + levels])
    ]
    rows = rows.withColumn(
        "own", F.shiftrightunsigned("value", FINGERPRINT_BITS - depth - levels)
    )
    non_empty_nodes = rows.select("rotation", F.col("own").alias("other")).distinct()
    prefix_distance = F.bit_count(F.col("own").bitwiseXOR(F.col("other")))
    pairs = (
        rows.withColumn(
            "branch", F.explode(F.sequence(F.lit(0), F.lit((1 << levels) - 1)))
        )
        .withColumn("other", first_descendant.bitwiseOR(F.col("branch")))
        .filter(prefix_distance <= F.create_map(*budget_entries)[F.col("rotation")])
        .join(non_empty_nodes, ["rotation", "other"], "semi")
    )
    ordered_pair = F.least("own", "other"), F.greatest("own", "other")
    expanded = pairs.select("rotation", F.lit(depth + levels), *ordered_pair, "value")
    return materialize_table(expanded.toDF(*NODE_PAIR_COLUMNS, "value"), "node-pairs")


class Trie:
    """A path-compressed binary trie over sorted distinct values, stored in level order (root is 0).

    Each node covers the values at indices ``first`` through ``last``, which share a prefix of
    ``depth`` bits. ``ones`` and ``zeros`` are masks of the bits that are set and unset, respectively,
    in all of those values. An internal node's children are at indices ``child`` and ``child + 1``.
    """

    def __init__(self, values: np.ndarray):
        first = np.array([0])
        last = np.array([len(values) - 1])
        levels = []
        while len(first):
            suffix_mask = values[first] ^ values[last]
            for shift in (1, 2, 4, 8, 16, 32):
                suffix_mask |= suffix_mask >> np.uint64(shift)
            levels.append(
                (first, last, FINGERPRINT_BITS - np.bitwise_count(suffix_mask))
            )
            is_internal = first < last
            split_value = values[last[is_internal]] & ~(
                suffix_mask[is_internal] >> np.uint64(1)
            )
            split_idx = np.searchsorted(values, split_value)
            first = np.column_stack([first[is_internal], split_idx]).ravel()
            last = np.column_stack([split_idx - 1, last[is_internal]]).ravel()

        self.first, self.last, self.depth = map(
            np.concatenate, zip(*levels, strict=True)
        )
        self.child = 2 * np.cumsum(self.depth < FINGERPRINT_BITS) - 1
        self.ones, self.zeros = values[self.first], ~values[self.first]
        for depth in np.unique(self.depth)[-2::-1]:
            nodes = np.flatnonzero(self.depth == depth)
            for masks in (self.ones, self.zeros):
                masks[nodes] = masks[self.child[nodes]] & masks[self.child[nodes] + 1]


def label_components(
    values: np.ndarray, budgets: np.ndarray, across: bool = False
) -> np.ndarray:
    """Label each value with the lowest index in its connected component.

    ``values`` must be sorted and distinct. Two values are always connected if, for every d, their
    first d bits differ in at most ``budgets[d]`` positions. Other pairs within ``budgets[64]`` may
    also be connected. With ``across``, only pairs spanning the root's two subtrees are compared.
    """
    trie, roots = Trie(values), np.arange(len(values))
    run_ids = roots.copy()
    left_children = trie.child[trie.depth < FINGERPRINT_BITS][: 1 if across else None]
    stack = [(left_children, left_children + 1)]
    while stack:
        a, b = stack.pop()
        if len(a) > MAX_FRONTIER_SIZE:
            stack.append((a[:-MAX_FRONTIER_SIZE], b[:-MAX_FRONTIER_SIZE]))
            a = a[-MAX_FRONTIER_SIZE:]
            b = b[-MAX_FRONTIER_SIZE:]
        a_is_shallower = trie.depth[a] <= trie.depth[b]
        a, b = np.where(a_is_shallower, a, b), np.where(a_is_shallower, b, a)

        depth = trie.depth[a]
        diff_bits = trie.ones[a] & trie.zeros[b] | trie.zeros[a] & trie.ones[b]
        within_budget = np.bitwise_count(diff_bits) <= budgets[FINGERPRINT_BITS]
        within_budget &= (
            np.bitwise_count(diff_bits >> (FINGERPRINT_BITS - depth)) <= budgets[depth]
        )
        a, b = a[within_budget], b[within_budget]

        # Skip node pairs whose values are all in one component already; they cannot merge anything.
        can_merge = roots[trie.first[a]] != roots[trie.first[b]]
        for node in (a, b):
            can_merge |= run_ids[trie.first[node]] != run_ids[trie.last[node]]
        a, b = a[can_merge], b[can_merge]

        is_leaf = trie.depth[a] == FINGERPRINT_BITS
        if is_leaf.any():
            roots = _union_components(
                roots, trie.first[a[is_leaf]], trie.first[b[is_leaf]]
            )
            run_ids = np.cumsum(np.diff(roots, prepend=0) != 0)
        if not is_leaf.all():
            children = trie.child[a[~is_leaf]]
            other_nodes = b[~is_leaf]
            stack.append((np.append(children, children + 1), np.tile(other_nodes, 2)))
    return roots


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
