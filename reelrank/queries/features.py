"""Queries that build text, user and video features and join them to the interaction logs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.columns import (
    CANDIDATE_KEY,
    CATEGORY_NAME_COLUMNS,
    TARGET_COLUMNS,
    USER_CATEGORICAL_COLUMNS,
)
from reelrank.functions.values import quoted
from reelrank.operators import dimensions, enrichment, levels, tfidf
from reelrank.operators.cleaning import fill_invalid_keys
from reelrank.operators.encoding import label_book
from reelrank.operators.interactions import (
    parse_views,
    prepare_log,
    prepare_logs,
    union_with_labels,
)
from reelrank.operators.target_encoding import (
    NUM_FOLDS,
    INFERENCE_FOLD,
    apply_target_encoding,
    compute_target_means,
)
from reelrank.plans.training import (
    store_side_features,
    store_user_features,
    store_video_features,
)
from reelrank.session import (
    resolve_output_folder,
    stored,
    run_concurrently,
    write_table,
)
from reelrank.settings import Settings, load_default_settings
from reelrank.sources.data_folder import DataFolder

# The highest-cardinality categorical features, as (user features, video features).
HIGH_CARDINALITY_FEATURES = (
    ("onehot_feat3", "onehot_feat8"),
    ("author_id", "third_level_category_name"),
)


def caption_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each caption row's cleaned text and its tokens with stop words removed."""
    data = DataFolder(spark, folder)
    return tfidf.remove_stop_words(
        tfidf.tokenize_captions(data.video_captions), data.stop_words
    )


def caption_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50-term TF-IDF vocabulary with each term's index and IDF weight."""
    data = DataFolder(spark, folder)
    return tfidf.build_vocabulary(
        tfidf.tokenize_captions(data.video_captions), data.stop_words
    )


def build_text_features(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return 50 TF-IDF features per video."""
    data = DataFolder(spark, folder)
    features = tfidf.text_features(data.video_captions, data.stop_words)
    return write_table(features, resolve_output_folder(spark, output), "text_features")


def category_code_books(spark: SparkSession, folder: str) -> DataFrame:
    """Return the code-to-label mappings for the label-encoded user and video columns."""
    data = DataFolder(spark, folder)
    profiles = data.user_profiles
    user_mappings, video_mappings = run_concurrently(
        spark,
        partial(
            label_book,
            profiles,
            [name for name in USER_CATEGORICAL_COLUMNS if name in profiles.columns],
        ),
        partial(
            label_book,
            dimensions.get_first_video_categories(data.video_captions),
            CATEGORY_NAME_COLUMNS,
        ),
    )
    return user_mappings.unionByName(video_mappings)


def first_video_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three category names from each video's earliest caption row."""
    return dimensions.get_first_video_categories(
        DataFolder(spark, folder).video_captions
    )


def video_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each video's first author and mean daily counters."""
    return dimensions.aggregate_daily_stats(DataFolder(spark, folder).video_daily)


def build_user_features(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return user features: encoded profile attributes and training activity."""
    data = DataFolder(spark, folder)
    return store_user_features(
        data, data.train_views, resolve_output_folder(spark, output)
    )


def build_video_features(
    spark: SparkSession,
    folder: str,
    settings: Settings | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write and return video features: categories, text, author, daily means and popularity."""
    data = DataFolder(spark, folder)
    settings = settings or load_default_settings()
    output = resolve_output_folder(spark, output)
    return store_video_features(data, data.train_views, output, settings)


def video_features_without_daily(
    spark: SparkSession,
    folder: str,
    settings: Settings | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write and return video features built without the daily statistics source."""
    data = DataFolder(spark, folder).without("video_daily")
    settings = settings or load_default_settings()
    output = resolve_output_folder(spark, output)
    return store_video_features(data, data.train_views, output, settings)


def enrich_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Join the train and test logs to all user and video features, imputing missing values."""
    views, *side_tables = _load_logs_and_side_tables(DataFolder(spark, folder))
    feature_cols = map(quoted, enrichment.get_feature_names(*side_tables))
    return enrichment.join_side_features(views, *side_tables).selectExpr(
        "log_name",
        *CANDIDATE_KEY,
        "user_id",
        "video_id",
        *TARGET_COLUMNS,
        *feature_cols
    )


def assemble_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble numeric feature vectors, excluding keys and targets, in one layout for both logs."""
    views, *side_tables = _load_logs_and_side_tables(DataFolder(spark, folder))
    vectors = levels.feature_vectors(
        views, *side_tables, levels.build_level_index(views, *side_tables)
    )
    return vectors.select("log_name", *CANDIDATE_KEY, *TARGET_COLUMNS, "features")


def index_model_categoricals(spark: SparkSession, folder: str) -> DataFrame:
    """Index categorical feature levels on the training rows and report unseen test levels."""
    data = DataFolder(spark, folder)
    views = union_with_labels(
        {name: parse_views(log) for name, log in data.logs.items()}
    )
    return levels.build_level_index(views, *_load_categorical_side_tables(data))


def engagement_by_feature_level(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the like rate and mean watch ratio per categorical level in the training log."""
    data = DataFolder(spark, folder)
    train, side_tables = run_concurrently(
        spark,
        partial(prepare_log, data.train_views),
        partial(_load_categorical_side_tables, data),
    )
    return levels.compute_level_engagement(train, *side_tables)


def encode_wide_categoricals(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Target-encode four high-cardinality features using stored out-of-fold like and ratio means."""
    data, (user_cols, video_cols) = DataFolder(spark, folder), HIGH_CARDINALITY_FEATURES
    logs, (users, videos) = run_concurrently(
        spark,
        partial(prepare_logs, data.logs),
        partial(_load_categorical_side_tables, data),
    )
    side_tables = users.select("row_id", "user_id", *user_cols), videos.select(
        "video_id", *video_cols
    )
    is_train = F.col("log_name") == "train"
    feature_cols = sorted(user_cols + video_cols)
    fold = (
        F.when(is_train, F.pmod("row_id", F.lit(NUM_FOLDS)))
        .otherwise(INFERENCE_FOLD)
        .cast("int")
    )
    joined_df = enrichment.join_side_features(
        union_with_labels(logs), *side_tables
    ).withColumn("fold", fold)
    joined_df = stored(
        joined_df.select(
            "log_name", *CANDIDATE_KEY, "fold", *feature_cols, *TARGET_COLUMNS
        ),
        "joined",
    )

    targets = {"like": "liked", "ratio": "watch_ratio_clipped"}
    target_means = compute_target_means(
        joined_df.filter(is_train), feature_cols, targets
    )
    target_means = write_table(
        target_means, resolve_output_folder(spark, output), "level_means"
    )
    return apply_target_encoding(
        joined_df.drop(*TARGET_COLUMNS), feature_cols, target_means
    )


def _load_logs_and_side_tables(data: DataFolder) -> list[DataFrame]:
    """Return the union of the train and test logs, followed by the user and video feature tables.

    The watch ratio cap and the median used to impute duration are computed separately per log.
    """
    users = fill_invalid_keys(data.user_profiles, "user_id")

    def prepare_and_impute(log: DataFrame) -> DataFrame:
        return enrichment.impute_duration(prepare_log(log), users)

    train, test, side_tables = run_concurrently(
        data.spark,
        partial(prepare_and_impute, data.train_views),
        partial(prepare_and_impute, data.test_views),
        partial(store_side_features, data, load_default_settings()),
    )
    return [union_with_labels({"train": train, "test": test}), *side_tables]


def _load_categorical_side_tables(data: DataFolder) -> list[DataFrame]:
    """Return the user and video tables, omitting the non-categorical text and count features."""
    users, videos = run_concurrently(
        data.spark,
        partial(dimensions.encoded_profiles, data.user_profiles),
        partial(dimensions.encoded_categories, data.video_captions),
    )
    return [users, dimensions.with_daily_summary(videos, data.video_daily)]
