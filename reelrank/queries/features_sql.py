"""DuckDB reference SQL for the feature queries."""

from reelrank.columns import (
    CATEGORY_NAME_COLUMNS,
    DAILY_COUNT_COLUMNS,
    DEMOGRAPHIC_COLUMNS,
    USER_CATEGORICAL_COLUMNS,
)
from reelrank.queries.logs_sql import (
    PREPARED_INTERACTIONS,
    USER_ACTIVITY,
    VIDEO_POPULARITY,
)
from reelrank.queries.values_sql import expand_template, entity_id, nan_to_null_sql

TERM_INDICES = range(50)

_USER_NUMERIC_FEATURES = (
    "is_creator",
    "is_streamer",
    "follow_user_num",
    "fans_user_num",
    "friend_user_num",
    "register_days",
    "user_agg_interactions",
    "user_agg_unique_videos",
)
_VIDEO_NUMERIC_FEATURES = (
    *(f"tfidf_{term_index}" for term_index in TERM_INDICES),
    *(f"avg_daily_{name}" for name in DAILY_COUNT_COLUMNS),
    "video_agg_views",
    "video_agg_unique_users",
)
_SIDE_CATEGORICAL_FEATURES = (
    *USER_CATEGORICAL_COLUMNS,
    *DEMOGRAPHIC_COLUMNS,
    *CATEGORY_NAME_COLUMNS,
    "author_id",
)
_CATEGORICAL_FEATURES = (
    "hour_of_day",
    "day_of_week",
    "age_range",
    *_SIDE_CATEGORICAL_FEATURES,
)
_FEATURES = sorted(
    [
        *_CATEGORICAL_FEATURES,
        "video_duration",
        *_USER_NUMERIC_FEATURES,
        *_VIDEO_NUMERIC_FEATURES,
    ]
)


def tokenize_sql(captions_query: str) -> str:
    """Build SQL that cleans and tokenises captions. The input query must return valid ids."""
    return rf"""
    SELECT * EXCLUDE (stops), [
        word FOR word IN regexp_split_to_array(clean_text, '[\p{{Z}}\t-\r\x1c-\x1f\x85]')
        IF length(word) >= 2 AND NOT list_contains(stops, word)
    ] AS tokens
    FROM (
        SELECT row_id, video_id, regexp_replace(
            lower(concat(manual_cover_text, ' ', caption, ' ', topic_tag)),
            '[^\p{{L}}\p{{N}}_\p{{Z}}\t-\r\x1c-\x1f\x85]', '', 'g') AS clean_text
        FROM ({captions_query})
    ), (SELECT coalesce(list(word), []) AS stops FROM stop_words)
    """


_KEYED_CAPTIONS = (
    f"SELECT * REPLACE ({entity_id('video_id')} AS video_id) FROM video_captions"
)

CAPTION_TOKENS = tokenize_sql(
    f"SELECT * FROM ({_KEYED_CAPTIONS}) WHERE video_id IS NOT NULL"
)

CAPTION_VOCABULARY = f"""
WITH texts AS ({CAPTION_TOKENS}), kept AS (
    SELECT term, count(*) AS occurrences, count(DISTINCT row_id) AS documents
    FROM (SELECT row_id, unnest(tokens) AS term FROM texts)
    GROUP BY term ORDER BY occurrences DESC, term LIMIT {len(TERM_INDICES)}
)
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, occurrences, documents,
       ln((1 + (SELECT count(*) FROM texts)) / (1 + documents)) + 1 AS idf
FROM kept
"""


def mean_tfidf_sql(documents_query: str) -> str:
    """Build SQL for per-video document counts and mean TF-IDF weights from tokenised documents."""
    return f"""
    WITH corpus AS ({documents_query}), raw AS (
        SELECT row_id, term_index, count(*) * idf AS weight
        FROM (SELECT row_id, unnest(tokens) AS term FROM corpus)
        JOIN ({CAPTION_VOCABULARY}) USING (term) GROUP BY row_id, term_index, idf
    ), scaled AS (
        SELECT row_id, term_index, weight / sqrt(sum(weight ** 2) OVER (PARTITION BY row_id)) AS w
        FROM raw
    )
    SELECT video_id, count(DISTINCT row_id) AS documents,
           {expand_template("coalesce(sum(w) FILTER (term_index = #), 0) / documents AS tfidf_#", TERM_INDICES)}
    FROM corpus LEFT JOIN scaled USING (row_id) GROUP BY video_id
    """


TEXT_FEATURES = f"""
SELECT * EXCLUDE (documents) FROM ({mean_tfidf_sql(CAPTION_TOKENS)})
WHERE EXISTS ({CAPTION_VOCABULARY})
"""

FIRST_VIDEO_CATEGORIES = f"""
SELECT coalesce(video_id, -1) AS video_id, {expand_template("#", CATEGORY_NAME_COLUMNS)}
FROM ({_KEYED_CAPTIONS}) captions
QUALIFY row_number() OVER (PARTITION BY coalesce(captions.video_id, -1) ORDER BY row_id) = 1
"""

_CODE_BOOK_TEMPLATE = """
SELECT '#' AS column_name, label, (row_number() OVER (ORDER BY label) - 1)::INT AS code,
       count(*) AS row_count
FROM (SELECT coalesce(#, 'nan') AS label FROM {table}) GROUP BY label
"""

CATEGORY_CODE_BOOKS = f"""
WITH categories AS ({FIRST_VIDEO_CATEGORIES})
{expand_template(_CODE_BOOK_TEMPLATE.format(table="user_profiles"), USER_CATEGORICAL_COLUMNS, " UNION ALL ")}
UNION ALL
{expand_template(_CODE_BOOK_TEMPLATE.format(table="categories"), CATEGORY_NAME_COLUMNS, " UNION ALL ")}
"""

DAILY_SUMMARY = f"""
SELECT coalesce(video_id, -1) AS video_id, arg_min(coalesce(author_id, -1), row_id) AS author_id,
       count(*) AS daily_rows,
       {expand_template(f"avg(coalesce({nan_to_null_sql('#')}, 0)) AS avg_daily_#", DAILY_COUNT_COLUMNS)}
FROM video_daily GROUP BY 1
"""

_LABEL_CODE_TEMPLATE = "(dense_rank() OVER (ORDER BY coalesce(#, 'nan')) - 1)::INT AS #"

USER_FEATURES = f"""
SELECT users.*, {expand_template("coalesce(#, 0) AS #", ["user_agg_interactions", "user_agg_unique_videos"])}
FROM (
    SELECT * REPLACE (
        coalesce(user_id, -1) AS user_id, {expand_template(_LABEL_CODE_TEMPLATE, USER_CATEGORICAL_COLUMNS)},
        {expand_template("coalesce(#, 0) AS #", DEMOGRAPHIC_COLUMNS)}
    ) FROM user_profiles
) users LEFT JOIN ({USER_ACTIVITY}) USING (user_id)
"""

VIDEO_FEATURES = f"""
SELECT videos.*, {expand_template("coalesce(tfidf_#, 0) AS tfidf_#", TERM_INDICES)},
       coalesce(author_id, -1) AS author_id,
       {expand_template("coalesce(avg_daily_#, 0) AS avg_daily_#", DAILY_COUNT_COLUMNS)},
       {expand_template("coalesce(#, 0) AS #", ["video_agg_views", "video_agg_unique_users"])}
FROM (SELECT video_id, {expand_template(_LABEL_CODE_TEMPLATE, CATEGORY_NAME_COLUMNS)} FROM ({FIRST_VIDEO_CATEGORIES})) videos
LEFT JOIN ({TEXT_FEATURES}) USING (video_id)
LEFT JOIN ({DAILY_SUMMARY}) USING (video_id)
LEFT JOIN ({VIDEO_POPULARITY}) USING (video_id)
"""

VIDEO_FEATURES_WITHOUT_DAILY = f"""
SELECT * EXCLUDE ({expand_template("avg_daily_#", DAILY_COUNT_COLUMNS)}) REPLACE (-1::BIGINT AS author_id)
FROM ({VIDEO_FEATURES})
"""

JOINED_INTERACTIONS = f"""
SELECT log_name, views.row_id, coalesce(users.row_id, -1) AS profile_row, user_id, video_id,
       liked, watch_ratio_clipped, hour_of_day, day_of_week, video_duration,
       coalesce(age_range, '-1_missing') AS age_range,
       {expand_template("coalesce(#, 0) AS #", [*_SIDE_CATEGORICAL_FEATURES, *_USER_NUMERIC_FEATURES, *_VIDEO_NUMERIC_FEATURES])}
FROM ({PREPARED_INTERACTIONS}) views
LEFT JOIN ({USER_FEATURES}) users USING (user_id)
LEFT JOIN ({VIDEO_FEATURES}) USING (video_id)
"""

ENRICHED_INTERACTIONS = f"""
SELECT log_name, row_id, profile_row, user_id, video_id, liked, watch_ratio_clipped,
       {expand_template("#", _FEATURES)}
FROM (
    SELECT * REPLACE (
        coalesce(video_duration, median(video_duration) OVER (PARTITION BY log_name))
            AS video_duration
    ) FROM ({JOINED_INTERACTIONS})
)
"""

_LEVELS_TEMPLATE = """
SELECT '#' AS feature, #::VARCHAR AS level_value,
       if(train_rows > 0, row_number() OVER (PARTITION BY train_rows > 0 ORDER BY #) - 1, -1)
           AS level_index,
       train_rows, test_rows
FROM (
    SELECT #, count(*) FILTER (log_name = 'train') AS train_rows,
           count(*) FILTER (log_name = 'test') AS test_rows
    FROM enriched GROUP BY #
)
"""

CATEGORICAL_LEVELS = f"""
WITH enriched AS MATERIALIZED ({ENRICHED_INTERACTIONS}) {expand_template(_LEVELS_TEMPLATE, _CATEGORICAL_FEATURES, " UNION ALL ")}
"""

_VECTOR_ELEMENTS = ", ".join(
    (
        f"coalesce(list_position(seen_{name}, {name}) - 1, -1)"
        if name in _CATEGORICAL_FEATURES
        else f"coalesce({name}, 0)"
    )
    for name in _FEATURES
)

FEATURE_VECTORS = f"""
WITH enriched AS MATERIALIZED ({ENRICHED_INTERACTIONS})
SELECT log_name, row_id, profile_row, liked, watch_ratio_clipped,
       [{_VECTOR_ELEMENTS}]::DOUBLE[] AS features
FROM enriched, (
    SELECT {expand_template("list_sort(list(DISTINCT #)) AS seen_#", _CATEGORICAL_FEATURES)}
    FROM enriched WHERE log_name = 'train'
)
"""

_ENGAGEMENT_TEMPLATE = """
SELECT '#' AS feature, #::VARCHAR AS level_value, count(*) AS row_count, avg(liked) AS like_rate,
       avg(watch_ratio_clipped) AS mean_ratio,
       avg(liked) / (SELECT nullif(avg(liked), 0) FROM train) AS like_lift
FROM train GROUP BY #
"""

LEVEL_ENGAGEMENT = f"""
WITH train AS MATERIALIZED (SELECT * FROM ({ENRICHED_INTERACTIONS}) WHERE log_name = 'train')
{expand_template(_ENGAGEMENT_TEMPLATE, _CATEGORICAL_FEATURES, " UNION ALL ")}
"""

_OUT_OF_FOLD_MEANS = ", ".join(
    f"""
    (sum({target}) OVER (PARTITION BY {name}) - sum({target}) OVER (PARTITION BY {name}, fold)
     + 10 * coalesce((sum({target}) OVER () - sum({target}) OVER (PARTITION BY fold))
                     / nullif(sum(seen) OVER () - sum(seen) OVER (PARTITION BY fold), 0), 0))
    / (sum(seen) OVER (PARTITION BY {name}) - sum(seen) OVER (PARTITION BY {name}, fold) + 10)
    AS {name}_{suffix}"""
    for name in (
        "author_id",
        "onehot_feat3",
        "onehot_feat8",
        "third_level_category_name",
    )
    for suffix, target in (
        ("like", "seen * liked"),
        ("ratio", "seen * watch_ratio_clipped"),
    )
)

WIDE_LEVEL_MEANS = f"""
SELECT log_name, row_id, profile_row, fold, {_OUT_OF_FOLD_MEANS}
FROM (
    SELECT *, (log_name = 'train')::INT AS seen,
           CASE WHEN log_name = 'train' THEN (row_id % 5 + 5) % 5 ELSE -1 END::INT AS fold
    FROM ({ENRICHED_INTERACTIONS})
)
"""
