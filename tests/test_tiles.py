"""Tests for the tiled feature join, using the star join as the reference."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from reelrank.models.binned import Bins
from reelrank.models.factors import Factors
from reelrank.models.layout import FeatureLayout
from reelrank.models.recommender import FeatureTables
from reelrank.operators import tiles
from reelrank.operators.enrichment import get_feature_names

FACTOR_COUNT = 20
VIEW_SCHEMA = (
    "row_id long, user_id long, video_id long, hour_of_day int, day_of_week int, "
    "video_duration double"
)


@pytest.fixture(scope="module")
def tables(table):
    """Build feature tables with duplicate join keys for user 1 and video 2.

    Some IDs have only features or only latent factors.
    """
    rng = np.random.default_rng(5)
    profiles = [(7, 0, 3, 0.5), (8, 1, 4, 1.5), (9, 1, 5, 2.5), (10, None, 6, 3.5)]
    users_df = table("row_id long, user_id long, age long, weight double", profiles)
    videos_df = table(
        "video_id long, `plays.mean` double", [(0, 1.25), (2, 8.0), (2, 9.0)]
    )
    factor_dfs = (
        table(
            f"{side}_id long, {side}_factors array<float>",
            [(key, rng.normal(size=FACTOR_COUNT).tolist()) for key in (1, 2, 3)],
        )
        for side in ("user", "video")
    )
    return FeatureTables("", users_df, videos_df, Factors(*factor_dfs, FACTOR_COUNT))


@pytest.fixture(scope="module")
def layout(tables):
    feature_names = [*get_feature_names(tables.users, tables.videos), "als_score"]
    return FeatureLayout(feature_names, {}, {"age": -0.25, "plays.mean": 0.75}, {})


@pytest.fixture(scope="module")
def views(table):
    ids = [0, 1, 2, 3, 4, None]
    rows = [
        (i, ids[i % 6], ids[i // 6 % 6], i % 24, i % 7, i / 4 or None)
        for i in range(72)
    ]
    return table(VIEW_SCHEMA, rows)


def test_tiled_join_matches_star_join_exactly(tables, layout, views, nothing_is_small):
    with mock.patch.object(tiles, "ROWS_PER_BATCH", 5):
        tiled_df = tables.in_tiles(views, layout)
    expected_df = tables.with_feature_arrays(views, layout)
    assert tiled_df.dtypes == expected_df.dtypes
    assert sorted(map(repr, tiled_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )


def test_empty_log_returns_no_rows(tables, layout, views):
    assert tables.in_tiles(views.filter("row_id < 0"), layout).collect() == []


def test_binning_before_join_matches_binning_after_join(tables, layout, views):
    rows = tables.with_feature_arrays(views, layout).collect()
    feature_matrix = np.array([row.features for row in rows])
    bins = Bins.learn(feature_matrix, {}, 8)
    bin_indices = [
        np.searchsorted(bins.edges[i], col) for i, col in enumerate(feature_matrix.T)
    ]
    expected = zip(rows, np.transpose(bin_indices).tolist(), strict=True)
    binned_rows = tables.in_tiles(views, layout, bins).collect()
    assert sorted((row.row_id, list(row.features)) for row in binned_rows) == sorted(
        (row.row_id, row_bins) for row, row_bins in expected
    )


def test_hot_user_video_pair_is_distributed_across_all_tiles(spark, nothing_is_small):
    log_df = spark.range(40_000).selectExpr(
        "id AS row_id", "1L AS user_id", "2L AS video_id"
    )
    with mock.patch.object(tiles, "ROWS_PER_TILE", 2500):
        num_tiles, tile_col = tiles._assign_tiles(log_df)
    tile_sizes = [size for _, size in log_df.groupBy(tile_col).count().collect()]
    assert len(tile_sizes) == num_tiles and max(tile_sizes) < 3000


def test_tile_input_batches_contain_no_null_lists(tables, layout, views):
    original_assembler = tiles._assembler

    def validate_batch(batch):
        columns = pa.Table.from_batches([batch]).flatten().columns
        assert not any(
            column.null_count for column in columns if pa.types.is_list(column.type)
        )
        return batch

    def make_validating_assembler(*args):
        assemble = original_assembler(*args)
        return lambda batches: assemble(map(validate_batch, batches))

    with mock.patch.object(tiles, "_assembler", make_validating_assembler):
        tiled_df = tables.in_tiles(views, layout)
    assert tiled_df.count() == 98
