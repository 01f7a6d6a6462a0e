"""Tiled feature join for large logs that avoids shuffling user and video features with each view.

Views are partitioned into a 2D grid of tiles by user and video. Each tile receives one copy of the
features and factors of the users and videos it references, and its task joins them locally. The
number of copies therefore never exceeds the number of views, and is usually far smaller.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.columns import MISSING_ID
from reelrank.functions.values import array_literal, quoted
from reelrank.operators.enrichment import (
    VIEW_FEATURES,
    get_feature_names,
    side_features,
)
from reelrank.operators.skew import as_lookup, hot_keys
from reelrank.session import run_concurrently

KEYS = ("user_id", "video_id")

# Target number of views per tile (one task each), and the number of rows per output batch.
ROWS_PER_TILE = 400_000
ROWS_PER_BATCH = 4096

RecordBatchIterator = Iterator[pa.RecordBatch]

# Encodes a matrix as one byte per value, given the feature index of each of its columns.
ByteEncoder = Callable[[np.ndarray, Sequence[int]], np.ndarray]


def join_in_tiles(
    views: DataFrame,
    features: Sequence[DataFrame],
    factors: Sequence[DataFrame],
    factor_count: int,
    gaps: Mapping[str, float],
    coder: ByteEncoder | None = None,
) -> DataFrame:
    """Replace view-level features with ``profile_row``, ``features``, ``cold`` and ``als_score``.

    ``features`` and ``factors`` each hold the numeric user and video tables. The output features
    are those of ``join_feature_arrays`` followed by the ALS score, as an array, or as bytes if a
    ``coder`` is given.
    """
    num_tiles, tile_id = _assign_tiles(views)
    view_values = F.array(
        *(F.col(name).cast("double") for name in VIEW_FEATURES)
    ).alias("_values")
    other_cols = views.drop(*KEYS, *VIEW_FEATURES, "cold", "als_score").columns
    passthrough_cols = [quoted(name) for name in (*reversed(KEYS), *other_cols)]

    # Avoid null lists: for every row, Arrow's writer rescans the preceding run of null lists.
    empty_factors = F.array().alias("_factors")
    dfs = [
        views.select(
            tile_id,
            view_values,
            empty_factors,
            F.struct(*passthrough_cols).alias("view"),
        )
    ]
    for key, table, vectors in zip(KEYS, features, factors, strict=True):
        dfs.append(
            _replicate_to_tiles(
                views.select(tile_id, key).distinct(), key, table, vectors, gaps
            )
        )
    union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)

    feature_names = get_feature_names(*features)
    feature_groups = (VIEW_FEATURES, *map(side_features, features))
    feature_indices = [
        [feature_names.index(name) for name in group] for group in feature_groups
    ]
    dtype = "binary" if coder else "array<double>"
    added_fields = StructType.fromDDL(
        f"profile_row long, features {dtype}, cold boolean, als_score double"
    )
    schema = StructType(
        [*views.select(*passthrough_cols).schema, *added_fields]
    ).toNullable()
    join_tile = _assembler(feature_indices, factor_count, coder, ROWS_PER_BATCH)
    return union_df.repartitionById(num_tiles, "_tile").mapInArrow(join_tile, schema)


def _assign_tiles(views: DataFrame) -> tuple[int, Column]:
    """Return the tile count and ``_tile`` column. Hot ids are salted across their whole axis."""
    spark = views.sparkSession
    (num_rows, num_users, num_videos), *hot_ids = run_concurrently(
        spark,
        views.agg(F.count("*"), *map(F.approx_count_distinct, KEYS)).first,
        *(partial(hot_keys, views, key) for key in KEYS),
    )
    num_tiles = max(
        math.ceil(num_rows / ROWS_PER_TILE), spark.sparkContext.defaultParallelism
    )
    user_buckets = min(
        max(round(math.sqrt(num_tiles * num_users / max(num_videos, 1))), 1), num_tiles
    )
    video_buckets = math.ceil(num_tiles / user_buckets)

    def assign_bucket(axis: int, num_buckets: int) -> Column:
        key, salt = F.col(KEYS[axis]), F.lit(axis)
        hot_key_hash = F.when(key.isin(list(hot_ids[axis])), F.hash(salt, "row_id"))
        return F.pmod(hot_key_hash.otherwise(F.hash(salt, key)), F.lit(num_buckets))

    tile_id = assign_bucket(0, user_buckets) * video_buckets + assign_bucket(
        1, video_buckets
    )
    return user_buckets * video_buckets, tile_id.alias("_tile")


def _replicate_to_tiles(
    tile_keys: DataFrame,
    key: str,
    table: DataFrame,
    vectors: DataFrame,
    gaps: Mapping[str, float],
) -> DataFrame:
    """Return features, factors and a metadata struct named after ``key`` per (tile, id) pair."""
    feature_names = side_features(table)
    values_expr = f"array({', '.join(f'double({quoted(name)})' for name in feature_names)}) AS _values"
    row_id_expr = "row_id" if key == "user_id" else "NULL"
    feature_lookup = as_lookup(
        table, key, f"bigint({row_id_expr}) AS _row", values_expr
    )
    factor_lookup = as_lookup(
        vectors, key, f"{key.removesuffix('_id')}_factors AS _factors"
    )
    default_values = array_literal(
        [gaps.get(name, 0) for name in feature_names], "double"
    )
    metadata = F.struct(
        F.col(key).alias("_id"),
        F.coalesce("_row", F.lit(MISSING_ID)).alias("_row"),
        F.col("_factors").isNotNull().alias("_fitted"),
    )
    joined_df = tile_keys.join(feature_lookup, key, "left").join(
        factor_lookup, key, "left"
    )
    return joined_df.select(
        "_tile",
        F.coalesce("_values", default_values).alias("_values"),
        F.coalesce("_factors", F.array()).alias("_factors"),
        metadata.alias(key),
    )


def _assembler(
    places: Sequence[Sequence[int]],
    size: int,
    coder: ByteEncoder | None,
    batch_rows: int,
) -> Callable[[RecordBatchIterator], RecordBatchIterator]:
    """Build the per-tile join function, using closures so executors do not need this package.

    ``places`` holds the feature vector indices of the view, user and video values.
    """
    num_features = sum(map(len, places)) + 1
    encode = coder or (lambda values, _: values)
    column_order = np.argsort(
        [*(index for group in places for index in group), num_features - 1]
    )

    def to_matrix(list_array: pa.Array, num_columns: int) -> np.ndarray:
        return (
            list_array.flatten().to_numpy(False).reshape(len(list_array), num_columns)
        )

    def split_by_source(
        batches: RecordBatchIterator,
    ) -> list[tuple[pa.RecordBatch, np.ndarray]]:
        rows, values = ([], [], []), ([], [], [])
        for batch in batches:
            for source_idx, name in enumerate(("view", *KEYS)):
                if len(source_batch := batch.filter(batch[name].is_valid())):
                    chunk = pa.RecordBatch.from_struct_array(source_batch[name])
                    indices = places[source_idx]
                    values[source_idx].append(
                        encode(
                            to_matrix(source_batch["_values"], len(indices)), indices
                        )
                    )
                    columns = [*chunk.columns, source_batch["_factors"]], [
                        *chunk.column_names,
                        "_factors",
                    ]
                    rows[source_idx].append(
                        pa.record_batch(*columns) if name in KEYS else chunk
                    )
        return [
            (
                *pa.Table.from_batches(chunks).combine_chunks().to_batches(),
                np.vstack(encoded),
            )
            for chunks, encoded in zip(rows, values, strict=True)
            if chunks
        ]

    def get_join_indices(
        keys: pa.Array, ids: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return left and right indices of a null-safe equi-join. Every key must have a match."""
        unique_ids = ids.unique()
        key_codes, id_codes = (
            pc.index_in(array, unique_ids).to_numpy() for array in (keys, ids)
        )
        counts = np.bincount(id_codes)
        left_idx = np.repeat(np.arange(len(keys)), counts[key_codes])
        offsets = counts.cumsum()[key_codes] - counts[key_codes].cumsum()
        return (
            left_idx,
            np.argsort(id_codes)[np.arange(len(left_idx)) + offsets[left_idx]],
        )

    def extract_factors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        is_fitted = batch["_fitted"].to_numpy(False)
        fitted_vectors = to_matrix(batch["_factors"].filter(is_fitted), size)
        vectors = np.zeros((len(batch), size), fitted_vectors.dtype)
        vectors[is_fitted] = fitted_vectors
        return vectors, is_fitted

    def compute_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Sum each row's products in groups of eight to match ``dot_product`` bit for bit."""
        terms = list(np.multiply(left, right, dtype=np.float64).T)
        while len(terms) > 1:
            terms = [
                reduce(np.add, terms[start : start + 8])
                for start in range(0, len(terms), 8)
            ]
        return terms[0]

    def to_arrow_array(features: np.ndarray) -> pa.Array:
        offsets = np.arange(len(features) + 1, dtype=np.int32) * num_features
        flat = features.ravel()
        if coder is None:
            return pa.ListArray.from_arrays(offsets, flat)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(flat)]
        return pa.Array.from_buffers(pa.binary(), len(features), buffers)

    def join_tile(batches: RecordBatchIterator) -> RecordBatchIterator:
        if not (sources := split_by_source(batches)):
            return
        (views, users, videos), values = zip(*sources, strict=True)
        user_vectors, user_is_fitted = extract_factors(users)
        video_vectors, video_is_fitted = extract_factors(videos)
        view_matches, user_matches = get_join_indices(views["user_id"], users["_id"])
        pair_matches, video_matches = get_join_indices(
            views["video_id"].take(view_matches), videos["_id"]
        )

        # Sort rows by video so that repeated video features compress well when stored.
        join_indices = np.stack(
            [view_matches[pair_matches], user_matches[pair_matches], video_matches]
        )
        join_indices = join_indices[:, np.argsort(video_matches)]
        for start in range(0, len(video_matches), batch_rows):
            view_idx, user_idx, video_idx = batch_indices = join_indices[
                :, start : start + batch_rows
            ]
            is_cold = ~(user_is_fitted[user_idx] & video_is_fitted[video_idx])
            score = np.where(
                is_cold,
                0.0,
                compute_dot_products(user_vectors[user_idx], video_vectors[video_idx]),
            )
            blocks = [
                matrix.take(idx, axis=0)
                for matrix, idx in zip(values, batch_indices, strict=True)
            ]
            features = np.hstack(
                [*blocks, encode(score[:, None], [num_features - 1])]
            ).take(column_order, axis=1)
            profile_rows = users["_row"].take(user_idx)
            yield pa.record_batch(
                [
                    *views.take(view_idx).columns,
                    profile_rows,
                    to_arrow_array(features),
                    is_cold,
                    score,
                ],
                [*views.column_names, "profile_row", "features", "cold", "als_score"],
            )

    return join_tile
