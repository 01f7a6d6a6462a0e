"""Parse raw view logs into labelled interactions and compute aggregates over them."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.engagement import (
    clip_watch_ratio,
    day_of_week,
    hour_of_day,
    like_label,
)
from reelrank.functions.values import as_time, parse_numeric_column, nan_to_null
from reelrank.operators.numbering import add_row_number
from reelrank.operators.quantiles import compute_exact_quantile
from reelrank.session import run_concurrently

# Ratios above the maximum come from players left running and are excluded from the cap quantile.
MAX_WATCH_RATIO = 10.0
CAP_QUANTILE = 0.99


def parse_views(log: DataFrame) -> DataFrame:
    """Cast a raw log's columns and add hour, weekday and like label. Supports streaming input."""
    typed_df = log.select(
        "row_id",
        "user_id",
        "video_id",
        as_time(F.col("view_time").cast("string")).alias("view_time"),
        nan_to_null(F.col("video_duration").cast("double")).alias("video_duration"),
        F.coalesce(parse_numeric_column(log, "watch_ratio"), F.lit(0.0)).alias(
            "watch_ratio_original"
        ),
    )
    return typed_df.select(
        "row_id",
        "user_id",
        "video_id",
        "view_time",
        "video_duration",
        hour_of_day(F.col("view_time")).alias("hour_of_day"),
        day_of_week(F.col("view_time")).alias("day_of_week"),
        "watch_ratio_original",
        like_label(F.col("watch_ratio_original")).alias("liked"),
    )


def ratio_cap(views: DataFrame) -> float:
    """Return the exact 99th percentile of the parsed watch ratios up to ``MAX_WATCH_RATIO``.

    Falls back to ``MAX_WATCH_RATIO`` when the percentile is uninformative: it is undefined, it
    is 0, or every ratio in the log is the same.
    """
    ratio = F.col("watch_ratio_original")
    percentile = compute_exact_quantile(
        views, F.when(ratio <= MAX_WATCH_RATIO, ratio), CAP_QUANTILE
    )
    if not percentile or views.filter(ratio != percentile).isEmpty():
        return MAX_WATCH_RATIO
    return percentile


def prepare_log(log: DataFrame, cap: float | None = None) -> DataFrame:
    """Parse a raw log and add the clipped watch ratio. By default, ``cap`` is computed from the log."""
    views = parse_views(log)
    cap = ratio_cap(views) if cap is None else cap
    return views.withColumn(
        "watch_ratio_clipped", clip_watch_ratio(F.col("watch_ratio_original"), cap)
    )


def prepare_logs(logs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Prepare several named logs concurrently, computing a separate cap for each."""
    spark = next(iter(logs.values())).sparkSession
    prepared = run_concurrently(
        spark, *(partial(prepare_log, log) for log in logs.values())
    )
    return dict(zip(logs, prepared, strict=True))


def union_with_labels(
    tables: Mapping[str, DataFrame], label_col: str = "log_name"
) -> DataFrame:
    """Union tables with the same schema, prepending a column with each source table's name."""
    labelled_dfs = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def median_duration(views: DataFrame) -> float | None:
    """Return the exact median of the non-null video durations."""
    return compute_exact_quantile(views, F.col("video_duration"), 0.5)


def compute_video_popularity(views: DataFrame) -> DataFrame:
    """Count views and distinct viewers per video."""
    return views.groupBy("video_id").agg(
        F.count("*").alias("video_agg_views"),
        F.count_distinct("user_id").alias("video_agg_unique_users"),
    )


def compute_user_activity(views: DataFrame) -> DataFrame:
    """Count views and distinct videos per user."""
    return views.groupBy("user_id").agg(
        F.count("*").alias("user_agg_interactions"),
        F.count_distinct("video_id").alias("user_agg_unique_videos"),
    )


def build_confidence_matrix(interactions: DataFrame) -> DataFrame:
    """Build the sparse user-video matrix, summing ``watch_ratio_clipped + 1`` per pair."""
    return interactions.groupBy("user_id", "video_id").agg(
        F.count("*").alias("views"),
        F.sum(F.col("watch_ratio_clipped") + 1).alias("confidence"),
    )


def build_id_index(views: DataFrame) -> DataFrame:
    """Assign separate zero-based dense indices to users and videos in order of first appearance."""
    first_seen = (
        views.select(
            "row_id", F.col("user_id").alias("user"), F.col("video_id").alias("video")
        )
        .unpivot("row_id", ["user", "video"], "side", "entity_id")
        .groupBy("side", "entity_id")
        .agg(F.min("row_id").alias("first_row_id"))
    )
    return add_row_number(first_seen, ["first_row_id"], "dense_index", within="side")
