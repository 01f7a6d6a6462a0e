"""DuckDB reference SQL for the delivery queries. Assumes well-formed CSV quoting."""

from reelrank.columns import (
    CATEGORY_NAME_COLUMNS,
    DAILY_COUNT_COLUMNS,
    DEMOGRAPHIC_COLUMNS,
    TEXT_COLUMNS,
)
from reelrank.queries.features_sql import (
    FIRST_VIDEO_CATEGORIES,
    TERM_INDICES,
    mean_tfidf_sql,
    tokenize_sql,
)
from reelrank.queries.values_sql import (
    expand_template,
    entity_id,
    parse_double_sql,
    parse_timestamp_sql,
    nan_to_null_sql,
)

_FILES = r"""
SELECT file_id, feed, deliveries, coalesce(lines[1], []) AS header, lines[2:] AS records
FROM (
    SELECT file_id, feed, count(*) AS deliveries, [
        [
            if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw)
            FOR raw IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^,"])*),', 1)
        ] FOR line IN regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+')
    ] AS lines
    FROM csv_deliveries GROUP BY file_id, feed, body
)
"""

_VALIDATED_FILES = f"""
SELECT *, list_sort([name FOR name IN CASE feed
    WHEN 'views' THEN ['user_id', 'video_id', 'watch_ratio', 'time', 'video_duration']
    WHEN 'users' THEN ['user_id']
    WHEN 'captions' THEN {["video_id", *TEXT_COLUMNS, *CATEGORY_NAME_COLUMNS]}
    WHEN 'daily' THEN ['video_id']
    ELSE [] END IF NOT list_contains(header, name)]) AS lacking
FROM ({_FILES})
"""

_CELLS = f"""
SELECT file_id, feed, lacking, record_no, column_name,
       if(cell IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, cell) AS cell
FROM (
    SELECT *, fields[list_position(header, column_name)] AS cell
    FROM (
        SELECT *, unnest(list_distinct(header)) AS column_name
        FROM (
            SELECT * EXCLUDE (records), unnest(records) AS fields,
                   generate_subscripts(records, 1)::INT AS record_no
            FROM ({_VALIDATED_FILES})
        )
    )
)
"""

_KNOWN_COLUMNS = (
    "user_id",
    "video_id",
    "author_id",
    "watch_ratio",
    "time",
    "video_duration",
    *TEXT_COLUMNS,
    *CATEGORY_NAME_COLUMNS,
    *DAILY_COUNT_COLUMNS,
)

_RECORDS = f"""
SELECT file_id, feed, len(lacking) = 0 AS accepted, record_no, list(column_name) AS header,
       {expand_template('''max(cell) FILTER (column_name = '#') AS "#"''', _KNOWN_COLUMNS)}
FROM ({_CELLS}) GROUP BY file_id, feed, lacking, record_no
"""

DELIVERY_AUDIT = f"""
SELECT file_id, feed, deliveries, len(records) AS records,
       len([record FOR record IN records IF len(record) < len(header)]) AS short_records,
       coalesce(faulty, 0) AS bad_key_records,
       coalesce(array_to_string(lacking, ','), '') AS missing_columns,
       len(lacking) = 0 AND feed IN ('views', 'users', 'captions', 'daily') AS accepted
FROM ({_VALIDATED_FILES}) LEFT JOIN (
    SELECT file_id, count(*) AS faulty FROM ({_RECORDS})
    WHERE feed IN ('views', 'users') AND {entity_id("user_id")} IS NULL
       OR feed IN ('views', 'captions', 'daily') AND {entity_id("video_id")} IS NULL
    GROUP BY file_id
) USING (file_id)
"""

USER_FILE_SCHEMA = f"""
SELECT column_name,
       CASE WHEN count(cell) = 0 THEN 'double'
            WHEN count(cell) = count(try_cast(cell AS BIGINT))
                FILTER (regexp_full_match(cell, ' *[+-]?[0-9]+ *')) THEN 'bigint'
            WHEN count(cell) = count({parse_double_sql("cell")}) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(DISTINCT file_id) AS files, count(cell) AS present_values,
       count(record_no) - count(cell) AS missing_values
FROM (
    SELECT file_id, unnest(list_distinct(header)) AS column_name
    FROM ({_VALIDATED_FILES}) WHERE feed = 'users' AND len(lacking) = 0
) LEFT JOIN ({_CELLS}) USING (file_id, column_name)
GROUP BY column_name
"""

VIEW_RECORDS = f"""
SELECT * FROM (
    SELECT file_id, record_no, {entity_id("user_id")} AS user_id,
           {entity_id("video_id")} AS video_id, {parse_double_sql("watch_ratio")} AS watch_ratio,
           {parse_timestamp_sql('"time"')} AS view_time, {parse_double_sql("video_duration")} AS video_duration
    FROM ({_RECORDS}) WHERE feed = 'views' AND accepted
) WHERE user_id IS NOT NULL AND video_id IS NOT NULL
"""

CAPTION_RECORDS = f"""
SELECT file_id, record_no, coalesce(id, -1) AS video_id, id IS NOT NULL AS id_valid,
       {expand_template("#", [*TEXT_COLUMNS, *CATEGORY_NAME_COLUMNS])}
FROM (SELECT *, {entity_id("video_id")} AS id FROM ({_RECORDS}))
WHERE feed = 'captions' AND accepted
"""

USER_ATTRIBUTES = f"""
SELECT file_id, record_no, column_name, user_id, cell AS text_value,
       coalesce({parse_double_sql("cell")}, if(column_name IN {DEMOGRAPHIC_COLUMNS}, 0, NULL)) AS number_value
FROM (
    SELECT file_id, record_no, coalesce({entity_id("user_id")}, -1) AS user_id,
           unnest(list_distinct(header || {list(DEMOGRAPHIC_COLUMNS)})) AS column_name
    FROM ({_RECORDS}) WHERE feed = 'users' AND accepted
) LEFT JOIN ({_CELLS}) USING (file_id, record_no, column_name)
WHERE column_name <> 'user_id'
"""

_COUNTER_TEMPLATE = (
    f"if(list_contains(header, '#'), coalesce({parse_double_sql('#')}, 0), NULL) AS #"
)

DAILY_RECORDS = f"""
SELECT file_id, record_no, coalesce({entity_id("video_id")}, -1) AS video_id,
       coalesce({entity_id("author_id")}, -1) AS author_id, {expand_template(_COUNTER_TEMPLATE, DAILY_COUNT_COLUMNS)}
FROM ({_RECORDS}) WHERE feed = 'daily' AND accepted
"""

_MERGE_ACTION = """
CASE count(file_id) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END
    AS merge_action
"""

MERGED_POPULARITY = f"""
SELECT video_id, count(*) AS video_agg_views, count(DISTINCT user_id) AS video_agg_unique_users,
       count(file_id) AS added_views, {_MERGE_ACTION}
FROM (
    SELECT file_id, user_id, video_id FROM ({VIEW_RECORDS})
    UNION ALL SELECT NULL, user_id, video_id FROM train_views
)
GROUP BY video_id
"""

MERGED_DAILY_SUMMARY = f"""
SELECT video_id, first(author_id ORDER BY file_id NULLS FIRST, record_no) AS author_id,
       count(*) AS daily_rows, {expand_template("coalesce(avg(#), 0) AS avg_daily_#", DAILY_COUNT_COLUMNS)},
       {_MERGE_ACTION}
FROM (
    {DAILY_RECORDS}
    UNION ALL
    SELECT NULL, row_id, coalesce(video_id, -1), coalesce(author_id, -1),
           {expand_template(f"coalesce({nan_to_null_sql('#')}, 0)", DAILY_COUNT_COLUMNS)}
    FROM video_daily
)
GROUP BY video_id
"""

MERGED_CATEGORIES = f"""
SELECT video_id, {expand_template("#", CATEGORY_NAME_COLUMNS)}, file_id AS source_file_id,
       count(*) OVER (PARTITION BY video_id) - 1 AS ignored_records
FROM (({CAPTION_RECORDS}) UNION ALL BY NAME ({FIRST_VIDEO_CATEGORIES}))
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY file_id NULLS FIRST, record_no) = 1
"""

_NEW_DOCUMENTS = tokenize_sql(
    f"SELECT *, [file_id, record_no] AS row_id FROM ({CAPTION_RECORDS}) WHERE id_valid"
)

NEW_CAPTION_VECTORS = f"""
SELECT video_id, documents, [{expand_template("tfidf_#", TERM_INDICES)}] AS tfidf
FROM ({mean_tfidf_sql(_NEW_DOCUMENTS)})
"""
