"""Tests that every exact query matches its reference SQL on sample and edge-case data."""

import re

import pytest

from reelrank.queries import (
    deliveries,
    deliveries_sql,
    features,
    features_sql,
    logs,
    logs_sql,
    ranking,
    ranking_sql,
    streams,
    streams_sql,
)
from tests.support import (
    NO_BROADCAST_CONFIG,
    NON_DEFAULT_SESSION_CONFIG,
    assert_same_rows,
    configured,
    run_selected_queries,
    run_sql,
)

SQL_BY_QUERY = {
    logs.prepare_interactions: logs_sql.PREPARED_INTERACTIONS,
    logs.log_profile: logs_sql.LOG_PROFILE,
    logs.source_quality_report: logs_sql.SOURCE_QUALITY,
    logs.cold_start_coverage: logs_sql.COLD_START_COVERAGE,
    logs.narrow_numeric_types: logs_sql.NARROWED_TYPES,
    logs.video_popularity: logs_sql.VIDEO_POPULARITY,
    logs.user_activity: logs_sql.USER_ACTIVITY,
    logs.index_training_ids: logs_sql.TRAINING_ID_INDEX,
    logs.confidence_matrix: logs_sql.CONFIDENCE_MATRIX,
    features.caption_tokens: features_sql.CAPTION_TOKENS,
    features.caption_vocabulary: features_sql.CAPTION_VOCABULARY,
    features.build_text_features: features_sql.TEXT_FEATURES,
    features.category_code_books: features_sql.CATEGORY_CODE_BOOKS,
    features.first_video_categories: features_sql.FIRST_VIDEO_CATEGORIES,
    features.video_daily_summary: features_sql.DAILY_SUMMARY,
    features.build_user_features: features_sql.USER_FEATURES,
    features.build_video_features: features_sql.VIDEO_FEATURES,
    features.video_features_without_daily: features_sql.VIDEO_FEATURES_WITHOUT_DAILY,
    features.enrich_interactions: features_sql.ENRICHED_INTERACTIONS,
    features.assemble_feature_vectors: features_sql.FEATURE_VECTORS,
    features.index_model_categoricals: features_sql.CATEGORICAL_LEVELS,
    features.encode_wide_categoricals: features_sql.WIDE_LEVEL_MEANS,
    features.engagement_by_feature_level: features_sql.LEVEL_ENGAGEMENT,
    ranking.select_top_candidates: ranking_sql.SELECTED_CANDIDATES,
    ranking.rerank_top_candidates: ranking_sql.RERANKED_CANDIDATES,
    ranking.user_ranking_metrics: ranking_sql.USER_METRICS,
    ranking.evaluate_two_stage_ranking: ranking_sql.MEAN_METRICS,
    ranking.metrics_report: ranking_sql.METRICS_REPORT,
    ranking.popularity_baseline: ranking_sql.POPULARITY_METRICS,
    ranking.rerank_uplift: ranking_sql.RERANK_UPLIFT,
    ranking.metrics_by_user_segment: ranking_sql.SEGMENT_METRICS,
    ranking.recommendation_coverage: ranking_sql.LIST_COVERAGE,
    ranking.validation_auc: ranking_sql.VALIDATION_AUC,
    ranking.validation_mae: ranking_sql.VALIDATION_MAE,
    ranking.recommend_popular_unseen: ranking_sql.POPULAR_UNSEEN,
    deliveries.audit_deliveries: deliveries_sql.DELIVERY_AUDIT,
    deliveries.infer_user_file_schema: deliveries_sql.USER_FILE_SCHEMA,
    deliveries.ingest_view_files: deliveries_sql.VIEW_RECORDS,
    deliveries.ingest_caption_files: deliveries_sql.CAPTION_RECORDS,
    deliveries.ingest_user_files: deliveries_sql.USER_ATTRIBUTES,
    deliveries.ingest_daily_files: deliveries_sql.DAILY_RECORDS,
    deliveries.merge_view_deliveries: deliveries_sql.MERGED_POPULARITY,
    deliveries.merge_daily_deliveries: deliveries_sql.MERGED_DAILY_SUMMARY,
    deliveries.merge_caption_deliveries: deliveries_sql.MERGED_CATEGORIES,
    deliveries.text_features_for_new_captions: deliveries_sql.NEW_CAPTION_VECTORS,
    streams.stream_video_popularity: logs_sql.VIDEO_POPULARITY,
    streams.stream_user_activity: streams_sql.USER_ACTIVITY_AND_LAST_VIEW,
    streams.stream_daily_summary: features_sql.DAILY_SUMMARY,
    streams.stream_hourly_engagement: streams_sql.HOURLY_ENGAGEMENT,
    streams.stream_confidence_updates: streams_sql.UPDATED_CONFIDENCE,
    streams.stream_top_candidates: streams_sql.TOP_TEN_LISTS,
    streams.stream_enrich_interactions: streams_sql.ENRICHED_ARRIVALS,
    streams.stream_ingest_view_files: streams_sql.DAILY_LOAD_SUMMARY,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@pytest.fixture(scope="module")
def usual_results(spark, tiny_folder, request):
    return run_selected_queries(spark, tiny_folder, request)


@pytest.fixture(scope="module")
def awkward_results(spark, awkward_folder, request):
    with configured(spark, NO_BROADCAST_CONFIG | NON_DEFAULT_SESSION_CONFIG):
        return run_selected_queries(spark, awkward_folder, request)


@parametrize_queries
def test_matches_sql_on_sample_data(usual_results, tiny_folder, query):
    rows, _ = usual_results[query].result()
    assert_same_rows(rows, run_sql(SQL_BY_QUERY[query], tiny_folder))


@parametrize_queries
def test_matches_sql_on_edge_cases_with_broadcast_disabled(
    awkward_results, awkward_folder, query
):
    rows, plan = awkward_results[query].result()
    assert_same_rows(rows, run_sql(SQL_BY_QUERY[query], awkward_folder))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
