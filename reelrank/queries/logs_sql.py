"""DuckDB reference SQL for the log queries."""

from reelrank.columns import DAILY_COUNT_COLUMNS, DEMOGRAPHIC_COLUMNS
from reelrank.queries.values_sql import (
    expand_template,
    entity_id,
    parse_double_sql,
    parse_timestamp_sql,
    nan_to_null_sql,
)

_RAW_LOGS = """
SELECT 'train' AS log_name, * FROM train_views UNION ALL SELECT 'test', * FROM test_views
"""

PARSED_VIEWS = f"""
SELECT log_name, row_id, user_id, video_id, moment AS view_time,
       {nan_to_null_sql("video_duration")} AS video_duration,
       coalesce(hour(moment), -1)::TINYINT AS hour_of_day,
       coalesce(isodow(moment) - 1, -1)::TINYINT AS day_of_week,
       ratio AS watch_ratio_original, (ratio > 1)::TINYINT AS liked
FROM (
    SELECT *, {parse_timestamp_sql("view_time")} AS moment, coalesce({parse_double_sql("watch_ratio")}, 0) AS ratio
    FROM ({_RAW_LOGS})
)
"""

_RATIO_CAP = """
CASE WHEN count(DISTINCT watch_ratio_original) = 1 THEN 10 ELSE coalesce(nullif(
    quantile_cont(watch_ratio_original, 0.99) FILTER (watch_ratio_original <= 10), 0), 10) END
"""

PREPARED_INTERACTIONS = f"""
WITH views AS ({PARSED_VIEWS}),
caps AS (SELECT log_name, {_RATIO_CAP} AS cap FROM views GROUP BY log_name)
SELECT views.*, least(greatest(watch_ratio_original, 0), cap) AS watch_ratio_clipped
FROM views JOIN caps USING (log_name)
"""

LOG_PROFILE = f"""
SELECT log_name, count(row_id) AS row_count, count(DISTINCT user_id) AS users,
       count(DISTINCT video_id) AS videos,
       count(DISTINCT (user_id, video_id)) FILTER (row_id IS NOT NULL) AS pairs,
       count(*) FILTER (liked = 1) AS liked_rows, {_RATIO_CAP} AS ratio_cap,
       median(video_duration) AS median_duration
FROM (VALUES ('train'), ('test')) logs(log_name) LEFT JOIN ({PARSED_VIEWS}) USING (log_name)
GROUP BY log_name
"""

_LOG_CHECKS_TEMPLATE = f"""
SELECT '#' AS table_name, count(*) AS total_rows,
       count(*) FILTER (ratio IS NULL) AS bad_ratio,
       count(*) FILTER (ratio < 0) AS negative_ratio,
       count(*) FILTER (ratio > 10) AS ratio_above_10,
       count(*) - count({parse_timestamp_sql("view_time")}) AS bad_time,
       count(*) - count({nan_to_null_sql("video_duration")}) AS missing_duration,
       count(*) - count(DISTINCT (user_id, video_id, watch_ratio, view_time, video_duration))
           AS repeated_row
FROM (SELECT *, {parse_double_sql("watch_ratio")} AS ratio FROM #)
"""

SOURCE_QUALITY = f"""
SELECT table_name, check_name, total_rows, failing_rows FROM (UNPIVOT (
    {expand_template(_LOG_CHECKS_TEMPLATE, ["train_views", "test_views"], " UNION ALL ")}
    UNION ALL BY NAME
    SELECT 'user_profiles' AS table_name, count(*) AS total_rows,
           count(*) - count(user_id) AS bad_key,
           count(user_id) - count(DISTINCT user_id) AS repeated_key
    FROM user_profiles
    UNION ALL BY NAME
    SELECT 'video_captions' AS table_name, count(*) AS total_rows,
           count(*) - count(id) AS bad_key, count(id) - count(DISTINCT id) AS repeated_key
    FROM (SELECT {entity_id("video_id")} AS id FROM video_captions)
    UNION ALL BY NAME
    SELECT 'video_daily' AS table_name, count(*) AS total_rows,
           count(*) - count(video_id) AS bad_key, count(*) - count(author_id) AS missing_author,
           count(*) FILTER ({expand_template("# IS NULL OR isnan(#)", DAILY_COUNT_COLUMNS, " OR ")})
               AS missing_counter
    FROM video_daily
) ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME check_name VALUE failing_rows)
"""

COLD_START_COVERAGE = f"""
SELECT user_id IN (SELECT user_id FROM train_views) AS user_trained,
       video_id IN (SELECT video_id FROM train_views) AS video_trained,
       user_id IN (SELECT coalesce(user_id, -1) FROM user_profiles) AS user_listed,
       video_id IN (SELECT coalesce({entity_id("video_id")}, -1) FROM video_captions)
           AS video_listed,
       count(*) AS row_count, count(DISTINCT user_id) AS users,
       count(DISTINCT video_id) AS videos, avg(liked) AS like_rate
FROM ({PARSED_VIEWS}) WHERE log_name = 'test' GROUP BY 1, 2, 3, 4
"""

_PROFILE_NUMERIC_COLUMNS = (
    "is_creator",
    "is_streamer",
    "follow_user_num",
    "fans_user_num",
    "friend_user_num",
    "register_days",
    *DEMOGRAPHIC_COLUMNS,
)
_LOG_NUMERIC_COLUMNS = ("user_id", "video_id", "video_duration")
_COLUMN_MIN_MAX = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
               lower(typeof(min({column}))) AS source_type,
               min({column})::DOUBLE AS min_value, max({column})::DOUBLE AS max_value
        FROM {table} WHERE NOT isnan({column})"""
    for table, columns in [
        ("train_views", _LOG_NUMERIC_COLUMNS),
        ("test_views", _LOG_NUMERIC_COLUMNS),
        ("user_profiles", _PROFILE_NUMERIC_COLUMNS),
    ]
    for column in columns
)

NARROWED_TYPES = f"""
SELECT table_name, column_name, source_type,
       CASE WHEN source_type = 'double'
                THEN if(greatest(-min_value, max_value) < 3.4028234663852886e38, 'float', 'double')
            WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
            WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
            WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrowed_type,
       min_value, max_value
FROM ({_COLUMN_MIN_MAX})
"""

VIDEO_POPULARITY = """
SELECT video_id, count(*) AS video_agg_views, count(DISTINCT user_id) AS video_agg_unique_users
FROM train_views GROUP BY video_id
"""

USER_ACTIVITY = """
SELECT user_id, count(*) AS user_agg_interactions,
       count(DISTINCT video_id) AS user_agg_unique_videos
FROM train_views GROUP BY user_id
"""

TRAINING_ID_INDEX = expand_template(
    """
    SELECT '#' AS side, #_id AS entity_id, min(row_id) AS first_row_id,
           row_number() OVER (ORDER BY min(row_id)) - 1 AS dense_index
    FROM train_views GROUP BY #_id
    """,
    ["user", "video"],
    "UNION ALL",
)

CONFIDENCE_MATRIX = f"""
SELECT user_id, video_id, count(*) AS views, sum(watch_ratio_clipped + 1) AS confidence
FROM ({PREPARED_INTERACTIONS}) WHERE log_name = 'train' GROUP BY user_id, video_id
"""
