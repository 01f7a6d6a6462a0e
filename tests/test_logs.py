"""Tests for interaction log preparation, holdout splits and approximate aggregations."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.operators import interactions, narrowing, sketches
from reelrank.queries import logs, logs_sql
from tests.support import LOG_SCHEMA, run_sql, collect_sorted_tuples


@pytest.fixture(scope="module")
def log_of(table):
    """Return a factory that builds a single-user, single-video log from watch ratios."""

    def build_log(ratios):
        return table(
            LOG_SCHEMA, [(i, 1, 2, ratio, None, None) for i, ratio in enumerate(ratios)]
        )

    return build_log


@pytest.fixture(scope="module")
def parsed(small_folder):
    return run_sql(logs_sql.PARSED_VIEWS, small_folder).to_pandas()


@pytest.fixture(scope="module")
def train(parsed):
    return parsed[parsed.log_name == "train"]


def test_prepare_log_adds_label_and_clips_watch_ratio(log_of):
    ratios = ["0.5", "1.0", "1.0004", "2.0", None, "-0.5", "4.0", "50.0"]
    rows = interactions.prepare_log(log_of(ratios)).orderBy("row_id").collect()
    assert [row.liked for row in rows] == [0, 0, 1, 1, 0, 0, 1, 1]
    clipped = [row.watch_ratio_clipped for row in rows]
    assert clipped == pytest.approx([0.5, 1.0, 1.0004, 2.0, 0, 0, 3.88, 3.88])


@pytest.mark.parametrize(
    ("ratios", "cap"),
    [
        ([], 10),
        (["2", "2.0"], 10),
        (["11", "12"], 10),
        (["0"] * 200 + ["3"], 10),
        (["2", "11"], 2),
    ],
    ids=[
        "empty",
        "constant",
        "all outliers",
        "zero percentile",
        "constant but for an outlier",
    ],
)
def test_ratio_cap_handles_degenerate_distributions(log_of, ratios, cap):
    views_df = interactions.parse_views(log_of(ratios))
    assert interactions.ratio_cap(views_df) == cap
    assert sketches.estimate_cap_and_median(views_df).first().ratio_cap == cap


def test_confidence_is_summed_over_repeated_views(log_of):
    prepared_df = interactions.prepare_log(log_of(["0.5", "2.0", "broken"]), cap=10.0)
    assert collect_sorted_tuples(interactions.build_confidence_matrix(prepared_df)) == [
        (1, 2, 3, 5.5)
    ]


def test_downcast_uses_exclusive_bounds_and_preserves_values(table):
    schema = "id long, a long, b long, c long, d long, e double, f double, g double, h string"
    min_row = (1, 0, 0, -(2**31), None, 0.5, 0.0, None, "x")
    max_row = (2, 126, 127, 0, None, None, 1e39, None, "y")
    df = table(schema, [min_row, max_row])
    downcast_df = narrowing.downcast_columns(
        df, narrowing.choose_downcast_types(df, keep=["id"])
    )
    expected_types = "bigint tinyint smallint bigint bigint float double double string"
    assert [dtype for _, dtype in downcast_df.dtypes] == expected_types.split()
    assert collect_sorted_tuples(downcast_df) == collect_sorted_tuples(df)


def test_samples_have_exact_sizes_and_unchanged_rows(spark, small_folder):
    samples_df = logs.sample_interactions(spark, small_folder)
    for log_name, fraction in (("train", 0.2), ("test", 0.4)):
        source_df = spark.read.parquet(f"{small_folder}/{log_name}_views.parquet")
        log_sample_df = samples_df.where(F.col("log_name") == log_name).drop("log_name")
        assert log_sample_df.count() == round(fraction * source_df.count())
        assert log_sample_df.exceptAll(source_df).isEmpty()


def test_holdouts_have_exact_sizes_and_are_independent(spark, small_folder, train):
    stratified = (
        logs.stratified_holdout(spark, small_folder).toPandas().set_index("row_id")
    )
    unstratified = (
        logs.random_holdout(spark, small_folder).toPandas().set_index("row_id")
    )
    holdout_size = math.ceil(0.15 * len(train))
    assert stratified.in_holdout.sum() == unstratified.in_holdout.sum() == holdout_size
    assert stratified[stratified.in_holdout].liked.sum() == round(
        holdout_size * train.liked.mean()
    )
    overlap = (stratified.in_holdout & unstratified.in_holdout).sum()
    assert abs(overlap - 0.15 * holdout_size) <= 2 * math.sqrt(holdout_size) + 2


def test_stable_holdout_approximates_target_fraction_in_subsets(spark, small_folder):
    flags = logs.approx_stable_holdout(spark, small_folder).toPandas()
    for subset in (flags, flags[flags.liked == 1], flags[flags.regressor_holdout]):
        tolerance = 2 * math.sqrt(len(subset)) + 2
        assert abs(subset.classifier_holdout.sum() - 0.15 * len(subset)) <= tolerance


def test_approx_cap_and_median_are_within_rank_tolerance(spark, small_folder, parsed):
    for row in logs.approx_cap_and_median(spark, small_folder).collect():
        log = parsed[parsed.log_name == row.log_name]
        ratios = log.watch_ratio_original[log.watch_ratio_original <= 10]
        durations = log.video_duration.dropna()
        assert (row.ratio_rows, row.duration_rows) == (len(ratios), len(durations))
        assert np.quantile(ratios, 0.989) <= row.ratio_cap <= np.quantile(ratios, 0.991)
        assert (
            np.quantile(durations, 0.499)
            <= row.median_duration
            <= np.quantile(durations, 0.501)
        )


def test_approx_distinct_counts_are_within_tolerance(spark, small_folder, train):
    estimates = logs.approx_distinct_counts(spark, small_folder).toPandas()
    for side, distinct_col in (("video", "user_id"), ("user", "video_id")):
        exact = train.groupby(f"{side}_id")[distinct_col].agg(["size", "nunique"])
        actual = estimates[estimates.side == side].set_index("entity_id").sort_index()
        assert actual.row_count.to_dict() == exact["size"].to_dict()
        error = (actual.approx_distinct - exact["nunique"]).abs()
        assert (error <= np.maximum(0.05 * exact["nunique"], 2)).all()
        assert actual.approx_distinct.between(1, actual.row_count).all()


def test_approx_top_videos_returns_all_frequent_videos(spark, small_folder, train):
    counts = train.video_id.value_counts().items()
    frequent = sorted(
        (-views, video) for video, views in counts if views >= 0.001 * len(train)
    )
    expected = [
        (video, -views, i + 1, len(train)) for i, (views, video) in enumerate(frequent)
    ]
    assert collect_sorted_tuples(logs.approx_top_videos(spark, small_folder)) == sorted(
        expected
    )


def test_finds_frequent_videos_in_long_tailed_data(spark):
    video_id = (
        F.when(F.col("id") < 200, -1)
        .when(F.col("id") % 100 == 0, -2)
        .otherwise(F.col("id"))
    )
    views_df = spark.range(20_000, numPartitions=3).select(video_id.alias("video_id"))
    assert collect_sorted_tuples(
        sketches.find_frequent_videos(views_df, one_in=100)
    ) == [(-1, 200, 1, 20_000)]
    assert sketches.find_frequent_videos(views_df.limit(0)).collect() == []
