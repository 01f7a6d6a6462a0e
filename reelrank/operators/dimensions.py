"""Build the user and video feature tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.columns import (
    CATEGORY_NAME_COLUMNS,
    DAILY_COUNT_COLUMNS,
    DEMOGRAPHIC_COLUMNS,
    MISSING_ID,
    USER_CATEGORICAL_COLUMNS,
)
from reelrank.functions.values import quoted
from reelrank.operators.cleaning import (
    coerce_numeric,
    ensure_columns,
    deduplicate_keep_first,
    fill_invalid_keys,
)
from reelrank.operators.encoding import label_encode
from reelrank.operators.interactions import (
    compute_user_activity,
    compute_video_popularity,
)
from reelrank.operators.skew import star_join
from reelrank.operators.tfidf import text_features
from reelrank.session import run_concurrently
from reelrank.settings import TERM_COUNT


def encoded_profiles(profiles: DataFrame) -> DataFrame:
    """Label-encode the categorical profile columns and add any missing demographic columns.

    The schema is not fixed: unknown columns pass through and become features.
    """
    demographic_defaults = dict.fromkeys(DEMOGRAPHIC_COLUMNS, F.lit(0).cast("long"))
    users = ensure_columns(fill_invalid_keys(profiles, "user_id"), demographic_defaults)
    users = coerce_numeric(users, DEMOGRAPHIC_COLUMNS)
    return label_encode(
        users, [name for name in USER_CATEGORICAL_COLUMNS if name in users.columns]
    )


def build_user_features(profiles: DataFrame, train_df: DataFrame) -> DataFrame:
    """Return each profile row with encoded attributes and the user's training log activity.

    Users are not deduplicated, and users who appear only in the log are omitted.
    """
    return _join_metrics(
        encoded_profiles(profiles),
        compute_user_activity(train_df),
        "user_id",
        spread_by="row_id",
    )


def get_first_video_categories(captions: DataFrame) -> DataFrame:
    """Return the category names from each video's first row; invalid ids are grouped under -1."""
    categories = fill_invalid_keys(
        captions.select("row_id", "video_id", *CATEGORY_NAME_COLUMNS), "video_id"
    )
    return deduplicate_keep_first(categories, "video_id").drop("row_id")


def encoded_categories(captions: DataFrame) -> DataFrame:
    """Return one row per captioned video, with its category names label-encoded."""
    return label_encode(
        get_first_video_categories(captions),
        CATEGORY_NAME_COLUMNS,
        spread_by="video_id",
    )


def clean_daily_stats(daily_stats: DataFrame) -> DataFrame:
    """Replace missing or invalid video and author ids with -1, and missing counts with 0."""
    with_author_df = ensure_columns(daily_stats, {"author_id": F.lit(MISSING_ID)})
    count_cols = [name for name in DAILY_COUNT_COLUMNS if name in daily_stats.columns]
    return coerce_numeric(
        fill_invalid_keys(with_author_df, "video_id", "author_id"), count_cols
    )


def aggregate_daily_stats(daily_stats: DataFrame) -> DataFrame:
    """Aggregate per video: the author from its first row and the mean of each available count.

    Missing counts are treated as 0, while days without a row are ignored. Supports streaming input.
    """
    count_cols = [name for name in DAILY_COUNT_COLUMNS if name in daily_stats.columns]
    return (
        clean_daily_stats(daily_stats)
        .groupBy("video_id")
        .agg(
            F.min_by("author_id", "row_id").alias("author_id"),
            F.count("*").alias("daily_rows"),
            *(F.avg(name).alias(f"avg_daily_{name}") for name in count_cols),
        )
    )


def with_daily_summary(videos: DataFrame, daily_stats: DataFrame) -> DataFrame:
    """Add the author and daily means. If ``daily_stats`` is empty, add only the author, as -1."""
    summary = aggregate_daily_stats(
        daily_stats.select("row_id", "video_id")
        if daily_stats.isEmpty()
        else daily_stats
    )
    return _join_metrics(
        videos, summary.drop("daily_rows"), "video_id", {"author_id": MISSING_ID}
    )


def build_video_features(
    captions: DataFrame,
    daily_stats: DataFrame,
    stop_words: DataFrame,
    train_df: DataFrame,
    term_count: int = TERM_COUNT,
) -> DataFrame:
    """Build category, text, author, daily mean and popularity features for each captioned video."""
    videos, text_df = run_concurrently(
        captions.sparkSession,
        lambda: encoded_categories(captions),
        lambda: text_features(captions, stop_words, term_count),
    )
    videos = with_daily_summary(_join_metrics(videos, text_df, "video_id"), daily_stats)
    return _join_metrics(videos, compute_video_popularity(train_df), "video_id")


def _join_metrics(
    df: DataFrame,
    metrics_df: DataFrame,
    key: str,
    defaults: dict[str, int] | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Left-join numeric metrics, 0 by default. Pass ``spread_by`` if ``df`` may have duplicate keys."""
    if spread_by:
        joined = star_join(df, (key, metrics_df), spread_by=spread_by)
    else:
        joined = df.join(metrics_df, key, "left")
    fill_values = {name: 0 for name in metrics_df.columns if name != key} | (
        defaults or {}
    )
    return joined.fillna(fill_values).selectExpr(
        *map(quoted, [*df.columns, *fill_values])
    )
