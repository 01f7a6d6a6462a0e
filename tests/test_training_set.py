"""Tests for training sets: frequent categories are kept and row order ignores file layout."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from reelrank.columns import TARGET_COLUMNS
from reelrank.models import boosting
from reelrank.models.binned import BinnedRows
from reelrank.models.factors import SIDES, Factors
from reelrank.models.recommender import FeatureTables, TrainingSet
from reelrank.operators.enrichment import VIEW_FEATURES
from reelrank.operators.interactions import prepare_log
from reelrank.session import write_table
from reelrank.settings import TreeSettings
from tests.support import (
    NO_BROADCAST_CONFIG,
    assert_same_rows,
    configured,
    get_physical_plan,
    collect_sorted_tuples,
)

AUTHORS, PLANTED = 600, 499
SETTINGS = TreeSettings(
    ("classifier",), round_budget=2, learning_rate=0.5, min_leaf_rows=10
)


@pytest.fixture(scope="module")
def train(spark):
    """Author n has one video and is the n-th most watched. Only one author is always liked."""
    views = spark.range(AUTHORS).selectExpr(
        "id AS video_id",
        f"explode(sequence(0, 120 + ({AUTHORS} - id) div 20)) AS user_id",
    )
    liked = (F.col("video_id") == PLANTED) | (
        F.pmod(F.xxhash64("video_id", "user_id"), 10) == 0
    )
    log = views.withColumns(
        {
            "row_id": F.col("video_id") * 1000 + F.col("user_id"),
            "watch_ratio": liked.cast("double") * 2,
            "view_time": F.lit(None),
            "video_duration": F.pmod(F.xxhash64("user_id", "video_id"), 9973).cast(
                "double"
            ),
        }
    )
    return prepare_log(log)


@pytest.fixture
def fit(spark, table, tmp_path_factory):
    users = table("row_id long, user_id long, onehot_feat0 long", [])
    videos = spark.range(AUTHORS).selectExpr(
        "id AS video_id", f"id * 7 % {AUTHORS} AS author_id"
    )
    factor_dfs = (
        table(f"{side}_id long, {side}_factors array<float>", []) for side in SIDES
    )
    factors = Factors(*factor_dfs, size=1)

    def fit_recommender(df):
        tables = FeatureTables(
            str(tmp_path_factory.mktemp("model")), users, videos, factors
        )
        return TrainingSet(df, tables, SETTINGS).fit()

    return fit_recommender


def test_learns_signal_from_500th_most_frequent_author(fit, train):
    recommender = fit(train)
    assert recommender.layout.pooled_shares == {"author_id": 0, "onehot_feat0": 0}
    means = dict(
        recommender.score_log(train)
        .groupBy("video_id")
        .avg("classifier_score")
        .collect()
    )
    assert means[PLANTED] > 1.5 * sorted(means.values())[-10]


def test_scores_are_independent_of_file_layout_and_join_plan(
    spark, fit, train, tmp_path
):
    def fit_and_score(df):
        scored = fit(df).score_log(train.filter("user_id < 5"))
        return collect_sorted_tuples(scored.select("row_id", "classifier_score"))

    single_file_df = write_table(train.coalesce(1), str(tmp_path), "one")
    multi_file_df = write_table(
        train.repartition(13, "video_duration"), str(tmp_path), "many"
    )
    with configured(
        spark, NO_BROADCAST_CONFIG | {"spark.sql.files.maxPartitionBytes": "32k"}
    ):
        no_broadcast_scores = fit_and_score(multi_file_df)
    assert fit_and_score(single_file_df) == no_broadcast_scores
    assert len({score for _, score in no_broadcast_scores}) > 10


@pytest.fixture
def small_set(table, train, tmp_path_factory):
    """Return a factory for training sets in which user 1 has two profiles and user 2 has none."""
    users = table(
        "row_id long, user_id long, onehot_feat0 long",
        [(1, 0, 1), (2, 1, 2), (3, 1, 3)],
    )
    videos = table("video_id long, author_id long", [(0, 1)])
    views = train.filter("user_id < 3 AND video_id < 50")

    def make_training_set(known_ids=()):
        vectors = [(key, [0.5]) for key in known_ids]
        factor_dfs = (
            table(f"{side}_id long, {side}_factors array<float>", vectors)
            for side in SIDES
        )
        factors = Factors(*factor_dfs, size=1)
        tables = FeatureTables(
            str(tmp_path_factory.mktemp("model")), users, videos, factors
        )
        return TrainingSet(views, tables, SETTINGS)

    return make_training_set


def test_rows_built_in_waves_match_single_shuffle_partitioning(small_set):
    wave_overrides = {"ROWS_PER_PARTITION": 50, "PARTITIONS_PER_WAVE": 2}
    with mock.patch.multiple("reelrank.models.recommender", **wave_overrides):
        wave_df = small_set().rows
    keys = ["row_id", "profile_row"]
    baseline_df = small_set().rows.repartition(4, *keys).sortWithinPartitions(*keys)
    actual, expected = (
        df.select("*", F.spark_partition_id()).collect()
        for df in (wave_df, baseline_df)
    )
    assert actual == expected and len(actual) == 200


def test_skips_caching_above_max_cached_rows(small_set):
    plans, original_fit_tree = [], boosting._fit_tree

    def fit_tree_spy(df, *args):
        plans.append(get_physical_plan(df))
        return original_fit_tree(df, *args)

    training_set = small_set()
    with (
        mock.patch("reelrank.models.recommender.MAX_CACHED_ROWS", 100),
        mock.patch.object(boosting, "_fit_tree", fit_tree_spy),
    ):
        training_set.fit()
    assert plans and not any("InMemoryRelation" in plan for plan in plans)


def test_large_set_trains_on_all_rows_without_checkpointing_vectors(small_set, train):
    overrides = {
        "MAX_VECTOR_ROWS": 100,
        "ROWS_PER_PARTITION": 50,
        "PARTITIONS_PER_WAVE": 2,
    }
    mock_checkpoint = mock.Mock()
    with mock.patch.multiple(
        "reelrank.models.recommender", checkpointed=mock_checkpoint, **overrides
    ):
        training_set = small_set()
        recommender = training_set.fit()
    assert not mock_checkpoint.called

    [model], columns = recommender.models, (
        "row_id",
        "profile_row",
        "liked",
        "classifier_score",
    )
    scored = training_set.scored_by(model)
    scored_from_vectors = recommender.score_log(
        train.filter("user_id < 3 AND video_id < 50")
    )
    assert_same_rows(scored.select(*columns), scored_from_vectors.select(*columns))
    assert (
        scored.filter("in_holdout").count()
        == training_set.held_out(model).count()
        == 30
    )


def test_scoring_large_log_in_waves_matches_single_pass(small_set, train):
    recommender = small_set().fit()
    views = train.filter("user_id < 6 AND video_id < 25")
    wave_overrides = {"ROWS_PER_PARTITION": 50, "PARTITIONS_PER_WAVE": 2}
    with mock.patch.multiple("reelrank.models.recommender", **wave_overrides):
        scored = recommender.score_log(views)
    assert "Join" not in get_physical_plan(scored)
    assert_same_rows(scored, recommender.score_log(views))


def shuffled_columns(df):
    """Yield the set of column names for each shuffle exchange in the physical plan."""
    plan = df._jdf.queryExecution().executedPlan()
    stack = [plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    while stack:
        node = stack.pop()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            yield set(node.schema().fieldNames())


def test_large_set_does_not_shuffle_user_factors_per_row(small_set, nothing_is_small):
    with (
        mock.patch("reelrank.models.recommender.MAX_VECTOR_ROWS", 100),
        mock.patch.object(BinnedRows, "store") as mock_store,
    ):
        small_set(known_ids=[0, 1])
    shuffles = list(shuffled_columns(mock_store.call_args.args[0]))
    assert shuffles and not any(
        {"liked", "user_factors"} <= columns for columns in shuffles
    )


def test_scoring_large_log_does_not_shuffle_user_factors_per_row(
    spark, small_set, train
):
    recommender = small_set(known_ids=[0, 1]).fit()
    views = train.filter("user_id < 6 AND video_id < 25")
    views = views.withColumn("row_id", F.struct(F.lit("a").alias("file_id"), "row_id"))
    with (
        mock.patch("reelrank.models.recommender.MAX_STAR_JOIN_ROWS", 100),
        configured(spark, NO_BROADCAST_CONFIG),
    ):
        scored = recommender.score_log(views)
        assert not any(
            {"liked", "user_factors"} <= columns for columns in shuffled_columns(scored)
        )
    expected = recommender.score_log(views)
    assert sorted(map(repr, scored.collect())) == sorted(map(repr, expected.collect()))


def test_large_set_passes_only_keys_features_and_targets_to_tiled_join(small_set):
    with (
        mock.patch("reelrank.models.recommender.MAX_VECTOR_ROWS", 100),
        mock.patch("reelrank.models.recommender.join_in_tiles") as mock_join,
        mock.patch.object(BinnedRows, "store"),
    ):
        small_set()
    keys = {"row_id", "user_id", "video_id"}
    assert set(mock_join.call_args.args[0].columns) == {
        *keys,
        *VIEW_FEATURES,
        *TARGET_COLUMNS,
    }
