"""Model-free ranking and evaluation: select by popularity, then rerank by mean watch ratio."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import metrics, ranking, validation
from reelrank.operators.cleaning import drop_invalid_keys
from reelrank.operators.interactions import parse_views, prepare_log, prepare_logs
from reelrank.operators.popular import popular_unseen
from reelrank.operators.quantiles import compute_exact_quantile
from reelrank.operators.ranking import (
    mean_ratio,
    build_score_table,
    view_count,
    join_scores,
)
from reelrank.operators.sampling import build_sample_flag
from reelrank.plans.reports import store_metrics_report
from reelrank.session import (
    checkpointed,
    resolve_output_folder,
    create_small_dataframe,
    run_concurrently,
)
from reelrank.settings import CUTOFFS, LOW_COST_TEST_FRACTION, load_default_settings
from reelrank.sources.data_folder import DataFolder


def select_top_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Select each test user's top 1,000 candidates by video popularity in the training log."""
    selected_df = _select_by_popularity(DataFolder(spark, folder))
    return selected_df.select(
        "user_id", "select_rank", "row_id", "video_id", "select_score"
    )


def rerank_top_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Rerank the selected candidates at each cutoff and add cumulative hits and discounted gains."""
    scored_df = _add_two_stage_scores(DataFolder(spark, folder))
    ranked_df = ranking.build_ranked_lists(
        scored_df, "select_score", "rerank_score", CUTOFFS
    )
    candidate_columns = ("row_id", "video_id", "select_rank", "rerank_score", "liked")
    return ranking.with_running_gains(ranked_df).select(
        *ranking.LIST_KEY, "pos", *candidate_columns, "hits", "discounted_gain"
    )


def user_ranking_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall, NDCG and average precision per test user at seven cutoffs."""
    return _evaluate_two_stage_ranking(_add_two_stage_scores(DataFolder(spark, folder)))


def evaluate_two_stage_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Average the four ranking metrics over all test users at seven cutoffs."""
    return metrics.compute_mean_metrics(user_ranking_metrics(spark, folder))


def metrics_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return an evaluation report with one line per metric and cutoff."""
    mean_metrics_df = evaluate_two_stage_ranking(spark, folder)
    return store_metrics_report(
        mean_metrics_df, CUTOFFS, resolve_output_folder(spark, output)
    )


def popularity_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean metrics for a baseline that ranks every user's candidates by view count."""
    data = DataFolder(spark, folder)
    scored_df = _score_by_popularity(data, prepare_log(data.test_views))
    return metrics.compute_mean_metrics(
        metrics.evaluate_ranking(scored_df, "select_score", None, CUTOFFS)
    )


def rerank_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare metrics before and after reranking, and count users whose NDCG rises or falls."""
    scored_df = _add_two_stage_scores(DataFolder(spark, folder))
    baseline_df = metrics.evaluate_ranking(scored_df, "select_score", None, CUTOFFS)
    return metrics.compute_rerank_uplift(
        baseline_df, _evaluate_two_stage_ranking(scored_df)
    )


def metrics_by_user_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean metrics by user activity level to identify underperforming segments."""
    data = DataFolder(spark, folder)
    user_metrics_df = _evaluate_two_stage_ranking(_add_two_stage_scores(data))
    return metrics.compute_segment_metrics(
        user_metrics_df, data.user_profiles, "user_active_degree"
    )


def recommendation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the recommendations' candidate catalogue coverage and exposure concentration."""
    data = DataFolder(spark, folder)
    selected_df = _select_by_popularity(data)
    return metrics.compute_list_coverage(
        selected_df, data.test_views, "select_score", CUTOFFS
    )


def approx_ranking_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate mean metrics from a 40% sample of test users, keeping all of their candidates."""
    data = DataFolder(spark, folder)
    seed = load_default_settings().sample_seed
    users_df = checkpointed(data.test_views.select("user_id").distinct())
    scored_df, is_sampled, user_count = run_concurrently(
        spark,
        lambda: _add_two_stage_scores(data),
        lambda: build_sample_flag(
            users_df, ["user_id"], LOW_COST_TEST_FRACTION, seed, math.ceil
        ),
        users_df.count,
    )
    return metrics.compute_mean_metrics(
        _evaluate_two_stage_ranking(scored_df.filter(is_sampled))
    ).select(
        "k",
        F.lit(user_count).cast("long").alias("users"),
        F.col("users").alias("sampled_users"),
        *metrics.METRICS.values(),
    )


def validation_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact test AUC of two baseline like predictors: video views and like rate."""
    return validation.compute_auc_by_scorer(
        _add_like_scores(spark, folder), ["views", "like_rate"]
    )


def approx_validation_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the AUC of the video like rate from a histogram, with guaranteed error bounds."""
    estimate = validation.estimate_auc(_add_like_scores(spark, folder), "like_rate")
    schema = "positives long, negatives long, approx_auc double, auc_low double, auc_high double"
    return create_small_dataframe(spark, [estimate], schema)


def validation_mae(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean absolute error of three regression baselines on the test rows."""
    train_df, test_df = prepare_logs(DataFolder(spark, folder).logs).values()
    target = F.col("watch_ratio_clipped")
    predictions_df = join_scores(
        test_df.withColumn(
            "constant_median",
            F.lit(compute_exact_quantile(train_df, target, 0.5) or 0.0),
        ),
        build_score_table(train_df, "video_id", video_mean=F.avg(target)),
        build_score_table(train_df, "user_id", user_mean=F.avg(target)),
    )
    return validation.compute_mae_by_predictor(
        predictions_df, ["video_mean", "user_mean", "constant_median"]
    )


def recommend_popular_unseen(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the ten most-viewed unseen videos to each user in the profiles or either log."""
    data = DataFolder(spark, folder)
    users_df = (
        drop_invalid_keys(data.user_profiles.select("user_id"), "user_id")
        .union(data.train_views.select("user_id"))
        .union(data.test_views.select("user_id"))
    )
    return popular_unseen(users_df.distinct(), data.train_views)


def _score_by_popularity(data: DataFolder, candidates_df: DataFrame) -> DataFrame:
    scores_df = build_score_table(
        data.train_views, "video_id", select_score=view_count()
    )
    return join_scores(candidates_df, scores_df)


def _select_by_popularity(data: DataFolder) -> DataFrame:
    return ranking.select_top(
        _score_by_popularity(data, data.test_views), "select_score", max(CUTOFFS)
    )


def _add_two_stage_scores(data: DataFolder) -> DataFrame:
    train_df, test_df = prepare_logs(data.logs).values()
    scores_df = build_score_table(
        train_df, "video_id", select_score=view_count(), rerank_score=mean_ratio()
    )
    return join_scores(test_df, scores_df)


def _evaluate_two_stage_ranking(scored_df: DataFrame) -> DataFrame:
    return metrics.evaluate_ranking(scored_df, "select_score", "rerank_score", CUTOFFS)


def _add_like_scores(spark: SparkSession, folder: str) -> DataFrame:
    train_df, test_df = map(parse_views, DataFolder(spark, folder).logs.values())
    scores_df = build_score_table(
        train_df, "video_id", views=view_count(), like_rate=F.avg("liked")
    )
    return join_scores(test_df, scores_df)
