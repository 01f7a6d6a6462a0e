"""Train a recommender from a data folder and score new views with a saved model."""

from functools import partial

from pyspark.sql import DataFrame

from reelrank.models.factors import ConfidenceMatrix, Factors
from reelrank.models.recommender import FeatureTables, Recommender, TrainingSet
from reelrank.operators.dimensions import build_user_features, build_video_features
from reelrank.operators.interactions import parse_views, prepare_log
from reelrank.operators.sampling import sample_rows
from reelrank.session import (
    new_work_folder,
    release_shuffles,
    scratch_folder,
    run_concurrently,
    write_table,
)
from reelrank.settings import Settings
from reelrank.sources.data_folder import DataFolder


def store_interactions(
    data: DataFolder, log_name: str, folder: str, settings: Settings
) -> DataFrame:
    """Sample the ``train`` or ``test`` log at the configured fraction, then prepare and write it."""
    if log_name == "train":
        sampled_log = sample_rows(
            data.train_views, settings.train_fraction, settings.sample_seed
        )
    else:
        sampled_log = sample_rows(
            data.test_views, settings.test_fraction, settings.sample_seed
        )
    return write_table(
        prepare_log(sampled_log), folder, f"{log_name}_interactions", compact=True
    )


def store_user_features(data: DataFolder, train: DataFrame, folder: str) -> DataFrame:
    """Build and write the user feature table."""
    return write_table(
        build_user_features(data.user_profiles, train), folder, "user_features"
    )


def store_video_features(
    data: DataFolder, train: DataFrame, folder: str, settings: Settings
) -> DataFrame:
    """Build and write the video feature table."""
    sources = data.video_captions, data.video_daily, data.stop_words
    video_features = build_video_features(*sources, train, settings.term_count)
    return write_table(video_features, folder, "video_features")


def store_side_features(data: DataFolder, settings: Settings) -> list[DataFrame]:
    """Build user and video features from the full training log and write them to a work folder."""
    train = data.train_views
    folder = new_work_folder(data.spark, "features")
    return run_concurrently(
        data.spark,
        partial(store_user_features, data, train, folder),
        partial(store_video_features, data, train, folder, settings),
    )


def store_factors(train: DataFrame, folder: str, settings: Settings) -> Factors:
    """Fit latent factors on prepared training interactions and save only the factors."""
    spark = train.sparkSession
    factor_settings = settings.factors
    with scratch_folder(spark, "matrix") as matrix_folder:
        with scratch_folder(spark, "pairs") as pair_folder:
            matrix = ConfidenceMatrix(train, matrix_folder, pair_folder)
            release_shuffles(spark)
            factor_iter = matrix.factorise_in_steps(
                factor_settings, [factor_settings.iterations]
            )
        release_shuffles(spark)
        return next(factor_iter).save(folder)


def build_training_set(
    data: DataFolder, folder: str, settings: Settings, work_folder: str | None = None
) -> TrainingSet:
    """Write all feature tables to ``folder`` and join them to the training log."""
    Recommender.withdraw(data.spark, folder)
    train = store_interactions(data, "train", folder, settings)
    tables = run_concurrently(
        data.spark,
        partial(store_user_features, data, train, folder),
        partial(store_video_features, data, train, folder, settings),
        partial(store_factors, train, folder, settings),
    )
    return TrainingSet(
        train, FeatureTables(folder, *tables), settings.trees, work_folder
    )


def train_recommender(data: DataFolder, folder: str, settings: Settings) -> Recommender:
    """Fit the factor and tree models and save them to ``folder``. The test log is never read."""
    with scratch_folder(data.spark, "binned") as temp_folder:
        return build_training_set(data, folder, settings, temp_folder).fit()


def score_saved(model_folder: str, raw_log: DataFrame, output_folder: str) -> DataFrame:
    """Score a raw log using only a saved recommender and write the result."""
    recommender = Recommender.load(raw_log.sparkSession, model_folder)
    output_cols = (
        "row_id",
        "profile_row",
        "user_id",
        "video_id",
        "cold",
        *recommender.score_columns,
    )
    with scratch_folder(raw_log.sparkSession, "scores") as temp_folder:
        scored_df = recommender.score_log(
            parse_views(raw_log), output_cols, temp_folder
        )
        return write_table(scored_df, output_folder, "scored_views")
