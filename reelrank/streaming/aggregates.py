"""Stateful streaming aggregations that are upserted into stored tables.

No watermarks are set, so late data is always counted and updates the aggregate for its key.
The cost of a micro-batch scales with its row count, since upserts do not look up stored rows.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.engagement import day_of_week, hour_of_day, hour_start
from reelrank.operators.dimensions import aggregate_daily_stats
from reelrank.operators.interactions import parse_views
from reelrank.sources.batch_store import KeyedTable, make_keep_latest_combiner
from reelrank.streaming.job import StreamJob, build_exactly_once_writer


def video_popularity_job(views: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains each video's view count and exact distinct viewer count."""
    counts_df = (
        _add_first_occurrence_rows(views)
        .groupBy("video_id")
        .agg(
            F.count_if(~F.col("first_meeting")).alias("video_agg_views"),
            F.count_if("first_meeting").alias("video_agg_unique_users"),
        )
    )
    return _build_upsert_job(counts_df, folder, ["video_id"])


def user_activity_job(views: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains views, distinct videos and the latest valid view time per user."""
    activity_df = (
        _add_first_occurrence_rows(parse_views(views))
        .groupBy("user_id")
        .agg(
            F.count_if(~F.col("first_meeting")).alias("user_agg_interactions"),
            F.count_if("first_meeting").alias("user_agg_unique_videos"),
            F.max("view_time").alias("last_view_time"),
        )
    )
    return _build_upsert_job(activity_df, folder, ["user_id"])


def daily_summary_job(daily: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains each video's first author and mean daily counters."""
    return _build_upsert_job(aggregate_daily_stats(daily), folder, ["video_id"])


def hourly_engagement_job(views: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains hourly view counts and like rates, excluding null view times."""
    hourly_df = (
        parse_views(views)
        .filter(F.col("view_time").isNotNull())
        .groupBy(hour_start(F.col("view_time")).alias("hour_start"))
        .agg(F.count("*").alias("views"), F.sum("liked").alias("liked_views"))
        .select(
            "hour_start",
            hour_of_day(F.col("hour_start")).alias("hour_of_day"),
            day_of_week(F.col("hour_start")).alias("day_of_week"),
            "views",
            "liked_views",
            (F.col("liked_views") / F.col("views")).alias("like_rate"),
        )
    )
    return _build_upsert_job(hourly_df, folder, ["hour_start"])


def _add_first_occurrence_rows(views: DataFrame) -> DataFrame:
    """Add a marker row to the views for the first occurrence of each user-video pair.

    Structured Streaming has no exact distinct count. Counting the marker rows provides one, with
    state distributed by pair instead of held in one growing set per popular video. Streaming
    ``dropDuplicates`` does not deduplicate before the shuffle, so each task first does so
    statelessly to keep a frequently repeated pair from causing skew.
    """

    def deduplicate_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.column_names).aggregate(
                []
            ).to_batches()

    pairs_df = views.select("user_id", "video_id")
    distinct_pairs_df = pairs_df.mapInArrow(
        deduplicate_pairs, pairs_df.schema
    ).dropDuplicates()
    return views.withColumn("first_meeting", F.lit(False)).unionByName(
        distinct_pairs_df.withColumn("first_meeting", F.lit(True)),
        allowMissingColumns=True,
    )


def _build_upsert_job(
    agg_df: DataFrame, folder: str, key_columns: Sequence[str]
) -> StreamJob:
    table = KeyedTable(
        agg_df.sparkSession, folder, make_keep_latest_combiner(key_columns)
    )
    table.create(agg_df.schema)
    return StreamJob(
        build_exactly_once_writer(agg_df, table.store, table.upsert), table.read
    )
