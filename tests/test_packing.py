"""Tests for bit-packing integer columns before a shuffle and the feature joins that use it."""

import pytest

from reelrank.operators.enrichment import join_feature_arrays, join_side_features
from reelrank.operators.packing import Packing
from reelrank.session import stored
from tests.support import configured, get_physical_plan, collect_sorted_tuples


def test_packing_round_trip_preserves_values_nulls_and_types(table):
    df = table(
        "a tinyint, `b.c` long, low long, whole long, none int, ratio double",
        [
            (-128, 2**40, -(2**63), -(2**63), None, 0.5),
            (127, None, 5 - 2**63, 2**63 - 1, None, None),
            (None, -(2**60), None, None, None, -1.0),
        ],
    )
    packing = Packing.learn(df, df.columns)
    packed_df = stored(df.selectExpr(*packing.carried), "packed")
    unpacked_df = packed_df.selectExpr(*map(packing.restored.get, df.columns)).toDF(
        *df.columns
    )
    assert len(packed_df.columns) < len(df.columns)
    assert (unpacked_df.dtypes, collect_sorted_tuples(unpacked_df)) == (
        df.dtypes,
        collect_sorted_tuples(df),
    )


@pytest.fixture
def sides(table, nothing_is_small):
    schema = (
        "row_id long, user_id long, video_id long, day_of_week int, hour_of_day int"
    )
    views_df = table(
        f"{schema}, video_duration double", [(1, 1, 1, 2, 3, 4.0), (2, 9, 9, 2, 3, 4.0)]
    )
    users_df = table(
        "row_id long, user_id long, a long, b long", [(7, 1, 5, 6), (8, 2, -3, 0)]
    )
    videos_df = table("video_id long, c double", [(1, 0.5)])
    return views_df, stored(users_df, "users"), stored(videos_df, "videos")


def assert_packed_join_without_sort_merge(joined_df):
    plan = get_physical_plan(joined_df)
    assert "_word_1" in plan and "SortMergeJoin" not in plan


def test_side_feature_join_packs_columns_and_avoids_sort_merge(sides):
    joined_df = join_side_features(*sides).select(
        "row_id", "profile_row", "a", "b", "c"
    )
    assert_packed_join_without_sort_merge(joined_df)
    assert collect_sorted_tuples(joined_df) == [(1, 7, 5, 6, 0.5), (2, -1, 0, 0, 0.0)]


def test_feature_array_join_packs_columns_and_avoids_sort_merge(sides):
    joined_df = join_feature_arrays(*sides, gaps={"b": -1}).select("row_id", "features")
    assert_packed_join_without_sort_merge(joined_df)
    assert collect_sorted_tuples(joined_df) == [
        (1, [5, 6, 0.5, 2, 3, 4]),
        (2, [0, -1, 0, 2, 3, 4]),
    ]


def test_feature_arrays_are_unpacked_outside_whole_stage_codegen(spark, sides):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan_nodes = get_physical_plan(join_feature_arrays(*sides, gaps={})).split(
            "\n\n"
        )
    [unpack_node] = [node for node in plan_nodes if "shiftright(_word_1" in node]
    assert "codegen id" not in unpack_node


def test_shuffle_joins_skip_repartition_by_row_id(sides):
    for joined_df in (join_side_features(*sides), join_feature_arrays(*sides, gaps={})):
        assert "hashpartitioning(row_id" not in get_physical_plan(joined_df)


def test_broadcast_joins_repartition_by_row_id_for_parallelism(spark, sides):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert "hashpartitioning(row_id" in get_physical_plan(
            join_side_features(*sides)
        )
