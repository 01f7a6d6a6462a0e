"""DuckDB reference SQL for the streaming jobs' output after all input has been processed."""

from reelrank.queries.deliveries_sql import VIEW_RECORDS
from reelrank.queries.features_sql import JOINED_INTERACTIONS
from reelrank.queries.logs_sql import LOG_PROFILE, PARSED_VIEWS
from reelrank.queries.ranking_sql import RERANKED_CANDIDATES

USER_ACTIVITY_AND_LAST_VIEW = f"""
SELECT user_id, count(*) AS user_agg_interactions,
       count(DISTINCT video_id) AS user_agg_unique_videos, max(view_time) AS last_view_time
FROM ({PARSED_VIEWS}) WHERE log_name = 'train' GROUP BY user_id
"""

HOURLY_ENGAGEMENT = f"""
SELECT date_trunc('hour', view_time) AS hour_start, hour_of_day, day_of_week, count(*) AS views,
       sum(liked)::BIGINT AS liked_views, avg(liked) AS like_rate
FROM ({PARSED_VIEWS}) WHERE log_name = 'train' AND view_time IS NOT NULL GROUP BY ALL
"""

UPDATED_CONFIDENCE = f"""
SELECT user_id, video_id, count(*) AS views, count(*) FILTER (log_name = 'test') AS new_views,
       sum(1 + least(greatest(watch_ratio_original, 0),
                     (SELECT ratio_cap FROM ({LOG_PROFILE}) WHERE log_name = 'train')))
           AS confidence
FROM ({PARSED_VIEWS}) GROUP BY user_id, video_id
"""

TOP_TEN_LISTS = f"""
SELECT user_id, pos, row_id, video_id, select_rank FROM ({RERANKED_CANDIDATES}) WHERE k = 10
"""

ENRICHED_ARRIVALS = f"""
WITH joined AS MATERIALIZED ({JOINED_INTERACTIONS})
SELECT * EXCLUDE (log_name, watch_ratio_clipped) REPLACE (
    coalesce(video_duration, (SELECT median(video_duration) FROM joined WHERE log_name = 'train'))
        AS video_duration
)
FROM joined WHERE log_name = 'test'
"""

DAILY_LOAD_SUMMARY = f"""
SELECT coalesce(strftime(view_time, '%Y-%m-%d'), 'unknown') AS view_day, count(*) AS records,
       count(DISTINCT file_id) AS files, count(DISTINCT user_id) AS users,
       count(*) FILTER (watch_ratio > 1) AS liked_records
FROM ({VIEW_RECORDS}) GROUP BY view_day
"""
