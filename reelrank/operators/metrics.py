"""Ranking metrics and comparison reports.

The definitions differ from Spark's ``RankingEvaluator``. Precision divides by the actual list
length, and average precision by the user's total number of liked candidates. NDCG uses the clipped
watch ratio as gain, and computes the ideal DCG from the selected rows only.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.columns import MISSING_LABEL, MISSING_TEXT
from reelrank.functions.engagement import discounted_gain, relevance_gain, safe_divide
from reelrank.functions.values import array_literal
from reelrank.operators.cleaning import (
    drop_invalid_keys,
    ensure_columns,
    deduplicate_keep_first,
)
from reelrank.operators.interactions import union_with_labels
from reelrank.operators.ranking import (
    LIST_KEY,
    expand_by_cutoff,
    build_ranked_lists,
    with_running_gains,
)
from reelrank.operators.skew import top_n_per_key
from reelrank.session import stored

# Maps each metric's display name to the column holding its mean, in report order.
METRICS = {
    "Precision": "precision_at_k",
    "Recall": "recall_at_k",
    "NDCG": "ndcg_at_k",
    "MAP": "map_at_k",
}

# Metric values within this tolerance are considered equal.
TOLERANCE = 1e-9


def compute_user_metrics(ranked_lists: DataFrame, candidates: DataFrame) -> DataFrame:
    """Evaluate each ranked list against all of its user's candidates. A zero denominator gives 0."""
    # Only liked rows contribute to the sums. Keep the first row so lists without likes aren't lost.
    liked_or_first_df = ranked_lists.filter((F.col("liked") == 1) | (F.col("pos") == 1))
    gain = relevance_gain(F.col("liked"), F.col("watch_ratio_clipped"))
    ideal_pos = F.row_number().over(Window.partitionBy(*LIST_KEY).orderBy(gain.desc()))
    list_totals = (
        with_running_gains(liked_or_first_df)
        .withColumn("ideal_gain", discounted_gain(gain, ideal_pos))
        .groupBy(*LIST_KEY)
        .agg(
            F.sum("liked").alias("hits"),
            F.sum(F.col("liked") * F.col("hits") / F.col("pos")).alias("precision_sum"),
            F.sum("discounted_gain").alias("dcg"),
            F.sum("ideal_gain").alias("ideal_dcg"),
        )
    )
    user_totals = candidates.groupBy("user_id").agg(
        F.count("*").alias("candidates"), F.sum("liked").alias("liked_total")
    )
    # Floating-point error could push the NDCG of a near-perfect list slightly above 1.
    ndcg = F.least(safe_divide(F.col("dcg"), F.col("ideal_dcg")), F.lit(1.0))
    return list_totals.join(user_totals, "user_id").select(
        *LIST_KEY,
        "candidates",
        "liked_total",
        "hits",
        (F.col("hits") / F.least("k", "candidates")).alias("precision_at_k"),
        safe_divide(F.col("hits"), F.col("liked_total")).alias("recall_at_k"),
        ndcg.alias("ndcg_at_k"),
        safe_divide(F.col("precision_sum"), F.col("liked_total")).alias("ap_at_k"),
    )


def evaluate_ranking(
    scored_df: DataFrame, select_by: str, rerank_by: str | None, cutoffs: Sequence[int]
) -> DataFrame:
    """Rank scored candidates and compute per-user metrics at each cutoff."""
    return compute_user_metrics(
        build_ranked_lists(scored_df, select_by, rerank_by, cutoffs), scored_df
    )


def compute_mean_metrics(user_metrics: DataFrame, *group_cols: str) -> DataFrame:
    """Compute unweighted means over users per group and cutoff, including users without likes."""
    return user_metrics.groupBy(*group_cols, "k").agg(
        F.count("*").alias("users"),
        F.avg("precision_at_k").alias("precision_at_k"),
        F.avg("recall_at_k").alias("recall_at_k"),
        F.avg("ndcg_at_k").alias("ndcg_at_k"),
        F.avg("ap_at_k").alias("map_at_k"),
    )


def unpivot_metrics(mean_metrics: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot mean metrics into ``metric`` and ``metric_value`` rows."""
    metric_cols = [F.col(column).alias(name) for name, column in METRICS.items()]
    return mean_metrics.unpivot([*id_cols, "k"], metric_cols, "metric", "metric_value")


def format_report_lines(mean_metrics: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Format numbered report lines, such as ``Recall@20: 0.4100``, in a single sorted partition."""
    cutoff_pos = F.array_position(array_literal(sorted(cutoffs), "int"), F.col("k"))
    metric_pos = F.array_position(array_literal(METRICS, "string"), F.col("metric"))
    value_text = F.col("metric_value").cast("decimal(5,4)").cast("string")
    lines = unpivot_metrics(mean_metrics).select(
        "metric",
        "k",
        ((cutoff_pos - 1) * len(METRICS) + metric_pos).cast("int").alias("line_no"),
        "metric_value",
        F.format_string("%s@%s: %s", "metric", "k", value_text).alias("line_text"),
    )
    return lines.orderBy("line_no").limit(len(cutoffs) * len(METRICS))


def compare_variants(variant_metrics: Mapping[str, DataFrame]) -> DataFrame:
    """Pivot mean metrics to one column per variant and pick the best; ties go to the first."""
    pivoted_df = (
        unpivot_metrics(
            union_with_labels(variant_metrics, "variant"), "variant", "users"
        )
        .groupBy("metric", "k", "users")
        .pivot("variant", list(variant_metrics))
        .agg(F.first("metric_value"))
    )
    max_value = F.array_max(F.array(*variant_metrics))
    best_variant = F.coalesce(
        *(
            F.when(F.col(name) >= max_value - TOLERANCE, name)
            for name in variant_metrics
        )
    )
    return pivoted_df.withColumn("best_variant", best_variant)


def compute_rerank_uplift(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare mean metrics before and after reranking per cutoff, and count the affected users."""

    def select_metrics(user_metrics: DataFrame, suffix: str) -> DataFrame:
        return user_metrics.selectExpr(
            *LIST_KEY, f"ndcg_at_k ndcg_{suffix}", f"ap_at_k map_{suffix}"
        )

    ndcg_delta = F.col("ndcg_after") - F.col("ndcg_before")
    metric_cols = ("ndcg_before", "ndcg_after", "map_before", "map_after")
    return (
        select_metrics(before_df, "before")
        .join(select_metrics(after_df, "after"), list(LIST_KEY))
        .groupBy("k")
        .agg(
            F.count("*").alias("users"),
            *(F.avg(name).alias(name) for name in metric_cols),
            F.count_if(ndcg_delta > TOLERANCE).alias("improved_users"),
            F.count_if(ndcg_delta < -TOLERANCE).alias("worsened_users"),
        )
    )


def compute_segment_metrics(
    user_metrics: DataFrame, profiles: DataFrame, segment_col: str
) -> DataFrame:
    """Compute mean metrics per value of ``segment_col``, using each user's first profile row."""
    profiles = ensure_columns(
        drop_invalid_keys(profiles, "user_id"), {segment_col: F.lit(None)}
    )
    label = F.coalesce(F.col(segment_col).cast("string"), F.lit(MISSING_LABEL))
    segments = deduplicate_keep_first(
        profiles.select("row_id", "user_id", label.alias("segment")), "user_id"
    )
    segmented_df = user_metrics.join(segments, "user_id", "left").fillna(
        {"segment": MISSING_TEXT}
    )
    return compute_mean_metrics(segmented_df, "segment")


def compute_list_coverage(
    selected_df: DataFrame,
    candidates: DataFrame,
    train_views_col: str,
    cutoffs: Sequence[int],
) -> DataFrame:
    """Compute candidate video coverage and exposure concentration per cutoff.

    ``train_views_col`` names the column of ``selected_df`` that is 0 for videos unseen in training.
    """
    exposure = stored(
        expand_by_cutoff(selected_df, cutoffs)
        .groupBy("k", "video_id")
        .agg(
            F.count("*").alias("filled"),
            F.count_if(F.col(train_views_col) == 0).alias("cold"),
        ),
        "exposure",
    )
    top_videos = top_n_per_key(
        exposure, "k", [F.desc("filled"), "video_id"], 10, "place", "video_id"
    )
    catalogue_size = candidates.select("video_id").distinct().count()
    return (
        exposure.groupBy("k")
        .agg(
            F.sum("filled").alias("slots"),
            F.count("*").alias("videos"),
            F.sum("cold").alias("cold"),
        )
        .join(top_videos.groupBy("k").agg(F.sum("filled").alias("leading")), "k")
        .select(
            "k",
            "slots",
            "videos",
            safe_divide(F.col("videos"), F.lit(catalogue_size)).alias("coverage"),
            (F.col("leading") / F.col("slots")).alias("top_10_share"),
            (F.col("cold") / F.col("slots")).alias("cold_share"),
        )
    )
