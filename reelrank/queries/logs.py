"""Queries that prepare, profile, validate and split the view logs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import interactions, narrowing, quality, sampling, sketches
from reelrank.operators.interactions import parse_views, union_with_labels
from reelrank.plans.training import store_interactions
from reelrank.session import (
    resolve_output_folder,
    create_small_dataframe,
    run_concurrently,
    write_table,
)
from reelrank.settings import (
    LOW_COST_TEST_FRACTION,
    LOW_COST_TRAIN_FRACTION,
    Settings,
    load_default_settings,
)
from reelrank.sources.data_folder import DataFolder


def prepare_interactions(
    spark: SparkSession,
    folder: str,
    settings: Settings | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write and return both logs with time features, like label and clipped watch ratio."""
    data, output = DataFolder(spark, folder), resolve_output_folder(spark, output)
    settings = settings or load_default_settings()
    jobs = [
        partial(store_interactions, data, name, output, settings) for name in data.logs
    ]
    return union_with_labels(
        dict(zip(data.logs, run_concurrently(spark, *jobs), strict=True))
    )


def log_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary statistics for each log.

    Includes row and like counts, distinct users, videos and user-video pairs, the watch ratio
    cap and the median duration.
    """
    logs = DataFolder(spark, folder).logs
    jobs = [
        partial(quality.profile_log, parse_views(log_df)) for log_df in logs.values()
    ]
    return union_with_labels(
        dict(zip(logs, run_concurrently(spark, *jobs), strict=True))
    )


def source_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values per source table that a run silently replaces, clips, drops or double-counts."""
    data = DataFolder(spark, folder)
    check_results = {
        "train_views": quality.check_log_quality(data.train_views),
        "test_views": quality.check_log_quality(data.test_views),
        "user_profiles": quality.check_key_quality(data.user_profiles, "user_id"),
        "video_captions": quality.check_key_quality(data.video_captions, "video_id"),
        "video_daily": quality.check_daily_quality(data.video_daily),
    }
    return union_with_labels(check_results, "table_name")


def cold_start_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the count and like rate of test rows that use default scores or zero-filled features."""
    data = DataFolder(spark, folder)
    return quality.compute_cold_start_groups(
        parse_views(data.test_views),
        data.train_views,
        data.user_profiles,
        data.video_captions,
    )


def narrow_numeric_types(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the logs and profiles with downcast numeric columns and return the chosen types."""
    data, output = DataFolder(spark, folder), resolve_output_folder(spark, output)

    def downcast_and_write(
        table_name: str, df: DataFrame, *key_columns: str
    ) -> list[tuple]:
        downcasts = narrowing.choose_downcast_types(df, keep=key_columns)
        write_table(narrowing.downcast_columns(df, downcasts), output, table_name)
        return [(table_name, *downcast) for downcast in downcasts]

    rows_per_table = run_concurrently(
        spark,
        partial(downcast_and_write, "train_views", data.train_views, "row_id"),
        partial(downcast_and_write, "test_views", data.test_views, "row_id"),
        partial(
            downcast_and_write, "user_profiles", data.user_profiles, "row_id", "user_id"
        ),
    )
    schema = (
        "table_name string, column_name string, source_type string, narrowed_type string, "
        "min_value double, max_value double"
    )
    return create_small_dataframe(
        spark, [row for rows in rows_per_table for row in rows], schema
    )


def video_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Count views and distinct viewers per video in the training log."""
    return interactions.compute_video_popularity(DataFolder(spark, folder).train_views)


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count views and distinct videos per user in the training log."""
    return interactions.compute_user_activity(DataFolder(spark, folder).train_views)


def index_training_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign contiguous matrix indexes to training users and videos in order of first appearance."""
    return interactions.build_id_index(DataFolder(spark, folder).train_views)


def confidence_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sparse user-video confidence matrix used to train the ALS model."""
    train_df = interactions.prepare_log(DataFolder(spark, folder).train_views)
    return interactions.build_confidence_matrix(train_df)


def sample_interactions(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return exact-size samples for a low-cost run: 20% of training rows and 40% of test rows."""
    data = DataFolder(spark, folder)
    seed = (settings or load_default_settings()).sample_seed
    train_df, test_df = run_concurrently(
        spark,
        partial(sampling.sample_rows, data.train_views, LOW_COST_TRAIN_FRACTION, seed),
        partial(sampling.sample_rows, data.test_views, LOW_COST_TEST_FRACTION, seed),
    )
    return union_with_labels({"train": train_df, "test": test_df})


def stratified_holdout(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Flag exactly 15% of the training rows for validation, stratified by the like label."""
    views_df = parse_views(DataFolder(spark, folder).train_views)
    tree_settings = (settings or load_default_settings()).trees
    fraction = tree_settings.holdout_fraction
    seed = tree_settings.classifier_seed
    is_holdout = sampling.in_holdout(
        views_df, ["row_id"], fraction, seed, label="liked"
    )
    return views_df.select("row_id", "liked", is_holdout.alias("in_holdout"))


def random_holdout(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Flag 15% of the training rows as a second, independent holdout without stratification."""
    train_df = DataFolder(spark, folder).train_views
    tree_settings = (settings or load_default_settings()).trees
    is_holdout = sampling.in_holdout(
        train_df,
        ["row_id"],
        tree_settings.holdout_fraction,
        tree_settings.regressor_seed,
    )
    return train_df.select(
        "row_id", "user_id", "video_id", is_holdout.alias("in_holdout")
    )


def approx_stable_holdout(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Flag about 15% of the training rows per model. Assignments stay stable as the log grows."""
    tree_settings = (settings or load_default_settings()).trees
    build_holdout_flag = partial(
        sampling.by_chance, ["row_id"], tree_settings.holdout_fraction
    )
    return parse_views(DataFolder(spark, folder).train_views).select(
        "row_id",
        "liked",
        build_holdout_flag(tree_settings.classifier_seed).alias("classifier_holdout"),
        build_holdout_flag(tree_settings.regressor_seed).alias("regressor_holdout"),
    )


def approx_cap_and_median(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each log's watch ratio cap and median duration in a single pass."""
    logs = DataFolder(spark, folder).logs.items()
    return union_with_labels(
        {
            name: sketches.estimate_cap_and_median(parse_views(log_df))
            for name, log_df in logs
        }
    )


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct viewers per video and distinct videos per user in the training log."""
    return sketches.estimate_distinct_counts(DataFolder(spark, folder).train_views)


def approx_top_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Find videos with at least 0.1% of the training views using a frequent-items sketch."""
    return sketches.find_frequent_videos(DataFolder(spark, folder).train_views)
