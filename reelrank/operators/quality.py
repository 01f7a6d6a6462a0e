"""Data quality checks for values a run would silently impute, drop, double-count or default."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.columns import DAILY_COUNT_COLUMNS, LOG_COLUMNS
from reelrank.functions.values import (
    as_time,
    parse_id_column,
    parse_numeric_column,
    nan_to_null,
)
from reelrank.operators.cleaning import ensure_columns, fill_invalid_keys
from reelrank.operators.interactions import median_duration, ratio_cap
from reelrank.operators.skew import star_join
from reelrank.session import run_concurrently


def profile_log(views: DataFrame) -> DataFrame:
    """Return a one-row summary of parsed views: counts, likes, ratio cap and median duration."""
    cap, median = run_concurrently(
        views.sparkSession, lambda: ratio_cap(views), lambda: median_duration(views)
    )
    return views.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("video_id").alias("videos"),
        F.count_distinct("user_id", "video_id").alias("pairs"),
        F.count_if(F.col("liked") == 1).alias("liked_rows"),
        F.lit(cap).alias("ratio_cap"),
        F.lit(median).cast("double").alias("median_duration"),
    )


def check_log_quality(log: DataFrame) -> DataFrame:
    """Count unparseable, out-of-range and missing values and duplicate rows in a raw log."""
    row_count = F.col("count")
    grouped_df = log.groupBy(
        *(name for name in LOG_COLUMNS if name != "row_id")
    ).count()
    ratio = F.col("ratio")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, row_count))

    return _count_check_failures(
        grouped_df.withColumn("ratio", parse_numeric_column(log, "watch_ratio")),
        F.sum(row_count),
        bad_ratio=count_rows_where(ratio.isNull()),
        negative_ratio=count_rows_where(ratio < 0),
        ratio_above_10=count_rows_where(ratio > 10),
        bad_time=count_rows_where(as_time(F.col("view_time").cast("string")).isNull()),
        missing_duration=count_rows_where(
            nan_to_null(F.col("video_duration")).isNull()
        ),
        repeated_row=F.sum(row_count - 1),
    )


def check_key_quality(table: DataFrame, key: str) -> DataFrame:
    """Count invalid and duplicate ids in a table expected to have one row per id."""
    id_counts = (
        table.select(parse_id_column(table, key).alias("id")).groupBy("id").count()
    )
    is_valid = F.col("id").isNotNull()
    row_count = F.col("count")
    return _count_check_failures(
        id_counts,
        F.sum(row_count),
        bad_key=F.sum(F.when(~is_valid, row_count)),
        repeated_key=F.sum(F.when(is_valid, row_count - 1)),
    )


def check_daily_quality(daily: DataFrame) -> DataFrame:
    """Count daily rows with a missing or invalid video id, author id or counter."""
    null_long = F.lit(None).cast("long")
    daily = ensure_columns(
        daily, dict.fromkeys(("author_id", *DAILY_COUNT_COLUMNS), null_long)
    )
    null_checks = (
        parse_numeric_column(daily, name).isNull() for name in DAILY_COUNT_COLUMNS
    )
    return _count_check_failures(
        daily,
        F.count("*"),
        bad_key=F.count_if(parse_id_column(daily, "video_id").isNull()),
        missing_author=F.count_if(parse_id_column(daily, "author_id").isNull()),
        missing_counter=F.count_if(reduce(or_, null_checks)),
    )


def _count_check_failures(df: DataFrame, total: Column, **checks: Column) -> DataFrame:
    counts = {"total_rows": total} | checks
    summary = df.agg(
        *(F.coalesce(count, F.lit(0)).alias(name) for name, count in counts.items())
    )
    results = summary.unpivot("total_rows", None, "check_name", "failing_rows")
    return results.select("check_name", "total_rows", "failing_rows")


def compute_cold_start_groups(
    candidates: DataFrame, train: DataFrame, profiles: DataFrame, captions: DataFrame
) -> DataFrame:
    """Group parsed candidates by user and video presence in the training and dimension tables."""

    def build_presence_flags(
        entity: str, dimension: DataFrame
    ) -> tuple[str, DataFrame]:
        key = f"{entity}_id"
        train_keys = train.select(key, F.lit(True).alias("trained"))
        dim_keys = fill_invalid_keys(dimension, key).select(
            key, F.lit(False).alias("trained")
        )
        flags = (
            F.bool_or("trained").alias(f"{entity}_trained"),
            F.bool_or(~F.col("trained")).alias(f"{entity}_listed"),
        )
        return key, train_keys.unionByName(dim_keys).groupBy(key).agg(*flags)

    flag_names = ["user_trained", "video_trained", "user_listed", "video_listed"]
    return (
        star_join(
            candidates,
            build_presence_flags("user", profiles),
            build_presence_flags("video", captions),
        )
        .fillna(False, flag_names)
        .groupBy(*flag_names)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("video_id").alias("videos"),
            F.avg("liked").alias("like_rate"),
        )
    )
