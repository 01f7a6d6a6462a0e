"""DuckDB statements of what two corpus queries return, for comparing the queries with."""

REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS line, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS MATERIALIZED (
    SELECT line, doc_id, unnest(words || [NULL]) AS word, unnest(range(len(words) + 1)) AS place
    FROM split
), windows AS (
    SELECT *, CASE WHEN count(word) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS run
    FROM placed
    WINDOW ahead AS (PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT line, doc_id, word, place, count(run) OVER (PARTITION BY run) > 1 AS recurs FROM windows
), covered AS (
    SELECT *, bool_or(recurs) OVER (PARTITION BY line ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM covered
GROUP BY line, doc_id
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS line, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), item_windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i:i + 9], ' ')
                   FOR i IN range(1, greatest(len(words) - 8, 2))]) AS run
    FROM split WHERE is_item AND len(words) > 0
), document_windows AS (
    SELECT line, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM split, (SELECT DISTINCT width FROM item_windows) WHERE NOT is_item
), hits AS (
    SELECT line, count(DISTINCT hit) AS n_hit,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT line, item_id, unnest(range(place, place + width)) AS hit
          FROM document_windows JOIN item_windows USING (run))
    GROUP BY line
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits.line IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (line)
WHERE NOT is_item
"""
