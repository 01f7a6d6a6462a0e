"""Cheaper approximations of exact log statistics, each with a known error."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.interactions import (
    CAP_QUANTILE,
    MAX_WATCH_RATIO,
    union_with_labels,
)
from reelrank.operators.quantiles import SKETCH_ACCURACY

# 2^12 registers give a standard error of 1.6%. Small sets are stored sparsely and are near-exact.
HLL_PRECISION = 12


def estimate_cap_and_median(views: DataFrame) -> DataFrame:
    """Estimate the ratio cap and median duration of parsed views in one pass, returning one row."""
    ratio = F.col("watch_ratio_original")
    inlier_ratio = F.when(ratio <= MAX_WATCH_RATIO, ratio)
    approx_cap = F.percentile_approx(inlier_ratio, CAP_QUANTILE, SKETCH_ACCURACY)
    is_valid_cap = (approx_cap != 0) & (F.min(ratio) < F.max(ratio))
    return views.agg(
        F.count(inlier_ratio).alias("ratio_rows"),
        F.when(is_valid_cap, approx_cap).otherwise(MAX_WATCH_RATIO).alias("ratio_cap"),
        F.count("video_duration").alias("duration_rows"),
        F.percentile_approx("video_duration", 0.5, SKETCH_ACCURACY).alias(
            "median_duration"
        ),
    )


def estimate_distinct_counts(views: DataFrame) -> DataFrame:
    """Estimate distinct users per video and videos per user, alongside exact row counts."""

    def count_by_key(key: str, distinct_col: str) -> DataFrame:
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg(distinct_col, HLL_PRECISION))
        return views.groupBy(F.col(key).alias("entity_id")).agg(
            F.count("*").alias("row_count"),
            F.least(estimate, F.count("*")).alias("approx_distinct"),
        )

    counts = {
        "video": count_by_key("video_id", "user_id"),
        "user": count_by_key("user_id", "video_id"),
    }
    return union_with_labels(counts, "side")


def find_frequent_videos(views: DataFrame, one_in: int = 1000) -> DataFrame:
    """Rank the videos with at least ``1 / one_in`` of all rows, in one pass over one column.

    At most ``one_in`` videos qualify, so each task emits only that many counts. The rollup computes
    the grand total in the same pass, and it sorts first. The counts in ``approx_views`` are exact.
    """
    counts = views.rollup("video_id").count()
    top_counts = counts.orderBy(F.desc("count"), "video_id").limit(one_in + 1)
    sorted_entries = F.sort_array(
        F.collect_list(F.struct(-F.col("count"), "video_id", "count"))
    )
    total = F.get("entries", 0)["count"].alias("total_rows")
    return (
        top_counts.agg(sorted_entries.alias("entries"))
        .select(F.posexplode("entries").alias("popularity_rank", "entry"), total)
        .filter(f"popularity_rank > 0 AND entry.count * {one_in} >= total_rows")
        .select("entry.video_id", "entry.count", "popularity_rank", "total_rows")
        .withColumnRenamed("count", "approx_views")
    )
