"""Alternating least squares for implicit feedback, with a bounded amount of shuffle data on disk.

Users and videos are split into blocks, one per partition. Each half-iteration is one shuffle: a
block receives the other side's factors that its pairs reference, and solves exactly for its own
ids. The initialization and equations match Spark ML's ALS. That implementation cannot be paused,
so its shuffle files accumulate across iterations, and it solves a full-size system even for an id
with a single pair.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.session import (
    new_work_folder,
    release_shuffles,
    run_concurrently,
    write_table,
)
from reelrank.settings import FactorSettings

SIDES = ("user", "video")

# Each job runs as many iterations as fit in this approximate shuffle budget, then writes the
# factors. If one iteration exceeds it, each half-iteration runs in waves of one block per core.
SHUFFLE_BYTES_PER_JOB = 1_000_000_000
MAX_ITERATIONS_PER_JOB = 5

# Small matrices use fewer blocks for solving than for initialization, to reduce the task count.
MIN_PAIRS_PER_BLOCK = 40_000

# Maximum number of pairs whose factor vectors a task processes at a time.
PAIRS_PER_BATCH = 2048

# Blocks store and exchange flat arrays tagged by kind. The peer is the source or destination
# block on the other side.
_PART_SCHEMA = "block int, kind string, peer int, data binary"

BatchIterator = Iterator[pa.RecordBatch]
BlockPart = tuple[int, str, int, np.ndarray]


def run_als(
    pairs: DataFrame,
    num_init_blocks: int,
    settings: FactorSettings,
    snapshot_iters: Collection[int],
    folder: str | None = None,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield user and video factors (``id, features``) at each of ``snapshot_iters``, ascending.

    ``pairs`` must be unique on ``user_index`` and ``video_index``; each has weight 1 + ``rating``.
    The input is read eagerly. Iterations run lazily from intermediate tables in ``folder``, which
    defaults to a new work folder.
    """
    spark = pairs.sparkSession
    size = settings.factor_count
    folder = folder or new_work_folder(spark, "alternating")
    blocks = min(num_init_blocks, math.ceil(pairs.count() / MIN_PAIRS_PER_BLOCK))

    def write_layout(side: str, other_side: str) -> DataFrame:
        side_df = pairs.select(
            F.col(f"{side}_index").alias("id"), f"{other_side}_index", "rating"
        )
        return write_table(
            _apply_per_block(side_df, "id", blocks, _layout(blocks)), folder, side
        )

    # Videos are solved first, so their initial factors are only needed to return iteration 0.
    sides = SIDES if 0 in snapshot_iters else SIDES[:1]
    initial_factors, user_layout, video_layout = run_concurrently(
        spark,
        partial(_initialize_factors, pairs, sides, num_init_blocks, settings),
        partial(write_layout, "user", "video"),
        partial(write_layout, "video", "user"),
    )
    routes = user_layout.union(video_layout).filter("kind = 'route'")
    bytes_per_iter = routes.agg(F.sum(F.length("data"))).first()[0] * size
    iters_per_job = max(
        min(SHUFFLE_BYTES_PER_JOB // bytes_per_iter, MAX_ITERATIONS_PER_JOB), 1
    )
    layouts = {"user": user_layout, "video": video_layout}
    use_waves = bytes_per_iter > SHUFFLE_BYTES_PER_JOB

    def chain_iterations(
        state: DataFrame, num_iters: int, keep_videos: bool
    ) -> DataFrame:
        """Chain half-iterations into a single job, starting from the stored user factors.

        Steps count down to zero; odd steps solve the videos.
        """
        parts = state.filter("kind = 'user'")
        num_half_steps = 2 * num_iters
        for remaining in range(num_half_steps, -1, -1):
            side = SIDES[remaining % 2]
            layout = layouts[side]
            if remaining == num_half_steps:
                layout = layout.filter("kind = 'route'")
            keep = remaining == 0 or (remaining == 1 and keep_videos)
            half_step = _make_half_step(side, settings, send=remaining > 0, keep=keep)
            parts = _apply_per_block(parts.union(layout), "block", blocks, half_step)
        return parts

    def solve_in_waves(
        state: DataFrame, side: str, other_side: str, name: str
    ) -> DataFrame:
        """Solve and write one side, shuffling only the factors that the current wave needs."""
        num_waves = _wave_count(spark, blocks)
        wave_dfs = []
        send_step = _make_half_step(other_side, settings, send=True, keep=False)
        solve_step = _make_half_step(side, settings, send=False, keep=True)
        for wave in range(num_waves):
            routes_df = layouts[other_side].filter(
                f"kind = 'route' AND peer % {num_waves} = {wave}"
            )
            layout_df = layouts[side].filter(
                f"kind != 'route' AND block % {num_waves} = {wave}"
            )
            factors_df = state.filter(F.col("kind") == other_side)
            messages_df = _apply_per_block(
                factors_df.union(routes_df), "block", blocks, send_step
            )
            parts = _apply_per_block(
                messages_df.union(layout_df), "block", blocks, solve_step
            )
            wave_dfs.append(write_table(parts, folder, f"{name}/{side}_{wave}"))
            release_shuffles(spark)
        return reduce(DataFrame.union, wave_dfs)

    def get_table_name(iteration: int, num_jobs: int) -> str:
        """Name the output table, reusing one that is no longer read but preserving snapshots."""
        if iteration in snapshot_iters and iteration < max(snapshot_iters):
            return f"after_{iteration}"
        return "latest" if use_waves else f"latest_{num_jobs % 2}"

    def iterate(state: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
        iteration, num_jobs = 0, 0
        for target_iter in sorted(snapshot_iters):
            while iteration < target_iter:
                num_iters = min(iters_per_job, target_iter - iteration)
                iteration = iteration + num_iters
                num_jobs = num_jobs + 1
                name = get_table_name(iteration, num_jobs)
                if use_waves:
                    videos_df = solve_in_waves(state, "video", "user", name)
                    users_df = solve_in_waves(videos_df, "user", "video", name)
                    state = (
                        users_df.union(videos_df)
                        if iteration == target_iter
                        else users_df
                    )
                else:
                    state = write_table(
                        chain_iterations(state, num_iters, iteration == target_iter),
                        folder,
                        name,
                    )
                    if iters_per_job < MAX_ITERATIONS_PER_JOB:
                        release_shuffles(spark)
            yield tuple(_unpack_factors(state, side, size) for side in SIDES)

    packed_dfs = (
        _apply_per_block(
            initial_factors[side], "id", blocks, _make_factor_packer(side, blocks, size)
        )
        for side in sides
    )
    initial_state = write_table(
        reduce(DataFrame.union, packed_dfs), folder, f"{get_table_name(0, 0)}/user_0"
    )
    return iterate(initial_state)


def _wave_count(spark: SparkSession, blocks: int) -> int:
    return math.ceil(blocks / spark.sparkContext.defaultParallelism)


def _initialize_factors(
    pairs: DataFrame, sides: Collection[str], blocks: int, settings: FactorSettings
) -> dict[str, DataFrame]:
    """Return Spark ML's seeded initial factors.

    They depend only on each side's ids, so one arbitrary pair per id is enough.
    """
    if "video" in sides:
        pairs = pairs.dropDuplicates(["user_index"]).union(
            pairs.dropDuplicates(["video_index"])
        )
    else:
        users_df = pairs.select("user_index").distinct()
        pairs = users_df.selectExpr(
            "*", f"user_index % {blocks} AS video_index", "1F AS rating"
        )
    model = ALS(
        maxIter=0,
        rank=settings.factor_count,
        seed=settings.seed,
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        userCol="user_index",
        itemCol="video_index",
    ).fit(pairs)
    return {
        side: model.userFactors if side == "user" else model.itemFactors
        for side in sides
    }


def _apply_per_block(
    rows: DataFrame,
    key: str,
    blocks: int,
    block_fn: Callable[[pa.Table], Iterator[BlockPart]],
) -> DataFrame:
    """Partition rows by ``key`` modulo ``blocks`` and apply ``block_fn`` to each partition.

    All task functions in this module are closures, so executors do not need this package installed.
    """
    schema = pa.schema(
        {"block": "int32", "kind": "string", "peer": "int32", "data": "binary"}
    )

    def map_partition(batches: BatchIterator) -> BatchIterator:
        if non_empty_batches := [batch for batch in batches if len(batch)]:
            for block, kind, peer, data in block_fn(
                pa.Table.from_batches(non_empty_batches)
            ):
                yield pa.record_batch(
                    [[block], [kind], [peer], [data.tobytes()]], schema=schema
                )

    return rows.repartitionById(blocks, F.col(key) % blocks).mapInArrow(
        map_partition, _PART_SCHEMA
    )


def _layout(blocks: int) -> Callable[[pa.Table], Iterator[BlockPart]]:
    """Return a function that sorts a block's pairs by id and builds its routing table.

    A route lists which of the block's ids a peer block needs. A pair's source is the index of its
    other-side id among the factor vectors that the block will receive.
    """

    def build_layout(pairs: pa.Table) -> Iterator[BlockPart]:
        own_ids, other_ids, ratings = (column.to_numpy() for column in pairs.columns)
        ids, local_idx, degrees = np.unique(
            own_ids, return_inverse=True, return_counts=True
        )
        block = int(ids[0]) % blocks
        peers = other_ids % blocks
        _, source_idx = np.unique(
            peers.astype(np.int64) << 32 | other_ids, return_inverse=True
        )
        order = np.argsort(local_idx << 32 | source_idx)
        yield block, "ids", 0, ids
        yield block, "degrees", 0, degrees.astype(np.int32)
        yield block, "sources", 0, source_idx[order].astype(np.int32)
        yield block, "ratings", 0, ratings[order]
        for peer in range(blocks):
            yield block, "route", peer, np.unique(local_idx[peers == peer]).astype(
                np.int32
            )

    return build_layout


def _factor_record_dtype(size: int) -> np.dtype:
    return np.dtype([("id", np.int32), ("features", np.float32, (size,))])


def _make_factor_packer(
    side: str, blocks: int, size: int
) -> Callable[[pa.Table], Iterator[BlockPart]]:
    record_dtype = _factor_record_dtype(size)

    def pack(rows: pa.Table) -> Iterator[BlockPart]:
        rows, records = rows.sort_by("id"), np.empty(len(rows), record_dtype)
        features = rows["features"].combine_chunks().flatten().to_numpy()
        records["id"], records["features"] = rows["id"].to_numpy(), features.reshape(
            -1, size
        )
        yield int(records["id"][0]) % blocks, side, 0, records

    return pack


def _unpack_factors(parts: DataFrame, side: str, size: int) -> DataFrame:
    record_dtype = _factor_record_dtype(size)

    def unpack(batches: BatchIterator) -> BatchIterator:
        for data in (data for batch in batches for data in batch["data"]):
            records = np.frombuffer(data.as_buffer(), record_dtype)
            offsets = np.arange(len(records) + 1, dtype=np.int32) * size
            features = pa.ListArray.from_arrays(offsets, records["features"].flatten())
            yield pa.record_batch([records["id"].copy(), features], ["id", "features"])

    return parts.filter(F.col("kind") == side).mapInArrow(
        unpack, "id int, features array<float>"
    )


def _make_half_step(
    side: str, settings: FactorSettings, send: bool, keep: bool
) -> Callable[[pa.Table], Iterator[BlockPart]]:
    """Return a function that solves for a block's factors, unless its input already has them.

    ``send`` emits the factors to peer blocks and ``keep`` emits them for the block itself. Both
    may be set.
    """
    size = settings.factor_count
    solve = _make_solver(settings.regularisation, PAIRS_PER_BATCH)
    record_dtype = _factor_record_dtype(size)
    dtypes = dict.fromkeys(SIDES, record_dtype) | {
        "ratings": "f4",
        "vectors": "f4",
        "gram": "f8",
    }

    def half_step(table: pa.Table) -> Iterator[BlockPart]:
        block = table["block"][0].as_py()
        parts = defaultdict(list)
        peers = []
        for row_idx in np.argsort(table["peer"].to_numpy()).tolist():
            kind, data = (
                table["kind"][row_idx].as_py(),
                table["data"][row_idx].as_buffer(),
            )
            parts[kind].append(np.frombuffer(data, dtypes.get(kind, "i4")))
            if kind == "route":
                peers.append(table["peer"][row_idx].as_py())

        if side in parts:
            [records] = parts[side]
        elif "ids" not in parts:
            return
        else:
            pairs = (parts[kind][0] for kind in ("degrees", "sources", "ratings"))
            src_factors = np.concatenate(parts["vectors"]).reshape(-1, size)
            records = np.empty(len(parts["ids"][0]), record_dtype)
            records["id"] = parts["ids"][0]
            records["features"] = solve(
                *pairs, src_factors, sum(parts["gram"]).reshape(size, size)
            )

        if side == "user":
            for video_records in parts["video"]:
                yield block, "video", 0, video_records
        if keep:
            yield block, side, 0, records
        if send:
            factors_f64 = records["features"].astype(np.float64)
            gram = factors_f64.T @ factors_f64
            for peer, route in zip(peers, parts["route"], strict=True):
                yield peer, "vectors", block, records["features"][route]
                yield peer, "gram", block, gram

    return half_step


def _make_solver(regularisation: float, batch_size: int) -> Callable[..., np.ndarray]:
    """Return a normal equation solver that batches ids with the same degree (number of pairs).

    An id with fewer pairs than factors needs only one unknown per pair (Woodbury identity).
    """

    def solve_woodbury(
        inverse: np.ndarray,
        src_factors: np.ndarray,
        source_idx: np.ndarray,
        ratings: np.ndarray,
    ) -> np.ndarray:
        factors = src_factors.take(source_idx, axis=0).astype(np.float64)
        projected = (
            (factors.reshape(-1, len(inverse)) @ inverse)
            .reshape(factors.shape)
            .swapaxes(1, 2)
        )
        lhs = factors @ projected
        lhs *= ratings
        lhs += np.eye(source_idx.shape[1])
        return projected @ np.linalg.solve(lhs, 1 + ratings)

    def solve_direct(
        base_lhs: np.ndarray,
        src_factors: np.ndarray,
        source_idx: np.ndarray,
        ratings: np.ndarray,
    ) -> np.ndarray:
        lhs, rhs = base_lhs, 0.0
        for start in range(0, source_idx.shape[1], batch_size):
            chunk = slice(start, start + batch_size)
            factors = src_factors.take(source_idx[:, chunk], axis=0).astype(np.float64)
            lhs = lhs + factors.swapaxes(1, 2) @ (factors * ratings[:, chunk])
            rhs = rhs + factors.swapaxes(1, 2) @ (1 + ratings[:, chunk])
        return np.linalg.solve(lhs, rhs)

    def solve(
        degrees: np.ndarray,
        source_idx: np.ndarray,
        ratings: np.ndarray,
        src_factors: np.ndarray,
        gram: np.ndarray,
    ) -> np.ndarray:
        size = len(gram)
        offsets = np.cumsum(degrees) - degrees
        factors = np.empty((len(degrees), size), np.float32)
        order = np.argsort(degrees)
        for group in np.split(order, np.flatnonzero(np.diff(degrees[order])) + 1):
            degree = int(degrees[group[0]])
            solver = solve_direct
            matrix = gram + regularisation * degree * np.eye(size)
            if degree < size and regularisation > 0:
                solver = solve_woodbury
                matrix = np.linalg.inv(matrix)
            ids_per_batch = max(batch_size // degree, 1)
            for ids in np.split(group, range(ids_per_batch, len(group), ids_per_batch)):
                pair_idx = offsets[ids, None] + np.arange(degree)
                weights = ratings[pair_idx, None].astype(np.float64)
                factors[ids] = solver(
                    matrix, src_factors, source_idx[pair_idx], weights
                )[:, :, 0]
        return factors

    return solve
