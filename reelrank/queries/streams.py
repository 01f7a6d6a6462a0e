"""Queries that backfill the streaming jobs by replaying the source tables."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.engagement import like_label
from reelrank.operators.enrichment import join_profile_rows
from reelrank.operators.interactions import median_duration, parse_views
from reelrank.plans.training import store_side_features, train_recommender
from reelrank.session import resolve_output_folder
from reelrank.settings import Settings, load_default_settings
from reelrank.sources.data_folder import DataFolder
from reelrank.sources.deliveries import feed_deliveries, land_files
from reelrank.sources.feeds import VIEWS
from reelrank.streaming import aggregates, serving
from reelrank.streaming.ingest import build_view_ingest_job
from reelrank.streaming.job import REPLAY_BATCHES, backfill


def stream_video_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each video's view count and exact distinct viewer count."""
    return backfill(
        DataFolder(spark, folder).train_views, aggregates.video_popularity_job
    )


def stream_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each user's activity counts and latest view time."""
    return backfill(DataFolder(spark, folder).train_views, aggregates.user_activity_job)


def stream_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each video's author and mean daily counts from the daily statistics."""
    return backfill(DataFolder(spark, folder).video_daily, aggregates.daily_summary_job)


def stream_hourly_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate views and like rate by event-time hour. Late rows update their original hour."""
    return backfill(
        DataFolder(spark, folder).train_views, aggregates.hourly_engagement_job
    )


def stream_confidence_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the training confidence matrix with incoming test views."""
    data = DataFolder(spark, folder)
    return backfill(
        data.test_views, partial(serving.confidence_job, train_log=data.train_views)
    )


def stream_top_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally select and rerank each user's top ten candidates."""
    data = DataFolder(spark, folder)
    job_factory = partial(serving.top_candidates_job, train_log=data.train_views)
    ranked_df = backfill(data.test_views, job_factory)
    return ranked_df.select("user_id", "pos", "row_id", "video_id", "select_rank")


def stream_enrich_interactions(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Join incoming test views to all features, imputing durations with the training median."""
    data = DataFolder(spark, folder)
    users_df, videos_df = store_side_features(data, settings or load_default_settings())
    default_duration = median_duration(
        join_profile_rows(parse_views(data.train_views), users_df)
    )
    job_factory = partial(
        serving.enrichment_job,
        users=users_df,
        videos=videos_df,
        duration=default_duration,
    )
    return backfill(data.test_views, job_factory)


def stream_score_candidates(
    spark: SparkSession,
    folder: str,
    settings: Settings | None = None,
    output: str | None = None,
) -> DataFrame:
    """Train and save the three models, then score the test views as they arrive."""
    data = DataFolder(spark, folder)
    model_folder = resolve_output_folder(spark, output)
    train_recommender(data, model_folder, settings or load_default_settings())
    return backfill(
        data.test_views, partial(serving.scoring_job, model_folder=model_folder)
    )


def stream_ingest_view_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest view files from the landing folder and summarise the loaded table by view date."""
    deliveries_df = feed_deliveries(
        DataFolder(spark, folder).csv_deliveries, VIEWS.name
    )
    work_folder = resolve_output_folder(spark, output)
    land_files(deliveries_df, f"{work_folder}/landing")
    files_per_batch = max(math.ceil(deliveries_df.count() / REPLAY_BATCHES), 1)
    records_df = build_view_ingest_job(
        spark, f"{work_folder}/landing", f"{work_folder}/table", files_per_batch
    ).catch_up()
    return records_df.groupBy("view_day").agg(
        F.count("*").alias("records"),
        F.count_distinct("file_id").alias("files"),
        F.count_distinct("user_id").alias("users"),
        F.sum(like_label(F.col("watch_ratio"))).alias("liked_records"),
    )
