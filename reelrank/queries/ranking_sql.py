"""DuckDB reference SQL for the model-free ranking queries."""

from reelrank.queries.logs_sql import PARSED_VIEWS, PREPARED_INTERACTIONS
from reelrank.queries.values_sql import expand_template

_CUTOFFS = "SELECT unnest([10, 20, 50, 100, 200, 500, 1000]) AS k"

_METRIC_AVERAGES = """
count(*) AS users, avg(precision_at_k) AS precision_at_k, avg(recall_at_k) AS recall_at_k,
avg(ndcg_at_k) AS ndcg_at_k, avg(ap_at_k) AS map_at_k
"""

SELECTED_CANDIDATES = """
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY select_score DESC, video_id, row_id)::INT
           AS select_rank,
       row_id, video_id, select_score
FROM (
    SELECT *, (SELECT count(*) FROM train_views WHERE video_id = test.video_id) AS select_score
    FROM test_views test
)
QUALIFY select_rank <= 1000
"""


def _ranked_lists_sql(order_by: str) -> str:
    return f"""
    WITH prepared AS ({PREPARED_INTERACTIONS}), means AS (
        SELECT video_id, round(avg(watch_ratio_clipped), 9) AS mean_ratio
        FROM prepared WHERE log_name = 'train' GROUP BY video_id
    ), placed AS (
        SELECT *, coalesce(mean_ratio, 0) AS rerank_score,
               row_number() OVER (PARTITION BY user_id, k ORDER BY {order_by})::INT AS pos
        FROM ({SELECTED_CANDIDATES})
        JOIN (
            SELECT row_id, liked, liked * watch_ratio_clipped AS gain
            FROM prepared WHERE log_name = 'test'
        ) USING (row_id)
        LEFT JOIN means USING (video_id)
        JOIN ({_CUTOFFS}) ON select_rank <= k
    )
    SELECT user_id, k, pos, row_id, video_id, select_rank, rerank_score, liked,
           sum(liked) OVER (PARTITION BY user_id, k ORDER BY pos)::BIGINT AS hits,
           gain / log2(pos + 1) AS discounted_gain, gain
    FROM placed
    """


def _user_metrics_sql(ranking_query: str) -> str:
    return f"""
    SELECT user_id, k, candidates, liked_total, sum(liked)::BIGINT AS hits,
           sum(liked) / least(k, candidates) AS precision_at_k,
           coalesce(sum(liked) / nullif(liked_total, 0), 0) AS recall_at_k,
           coalesce(sum(discounted_gain) / nullif(sum(gain / log2(ideal + 1)), 0), 0) AS ndcg_at_k,
           coalesce(sum(liked * hits / pos) / nullif(liked_total, 0), 0) AS ap_at_k
    FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, k ORDER BY gain DESC) AS ideal
        FROM ({ranking_query})
    ) JOIN (
        SELECT user_id, count(*) AS candidates, sum(liked)::BIGINT AS liked_total
        FROM ({PARSED_VIEWS}) WHERE log_name = 'test' GROUP BY user_id
    ) USING (user_id)
    GROUP BY user_id, k, candidates, liked_total
    """


_RERANKED_LISTS = _ranked_lists_sql("coalesce(mean_ratio, 0) DESC, select_rank")
_SELECTION_METRICS = _user_metrics_sql(_ranked_lists_sql("select_rank"))

RERANKED_CANDIDATES = f"SELECT * EXCLUDE (gain) FROM ({_RERANKED_LISTS})"

USER_METRICS = _user_metrics_sql(_RERANKED_LISTS)

MEAN_METRICS = f"SELECT k, {_METRIC_AVERAGES} FROM ({USER_METRICS}) GROUP BY k"

POPULARITY_METRICS = (
    f"SELECT k, {_METRIC_AVERAGES} FROM ({_SELECTION_METRICS}) GROUP BY k"
)

METRICS_REPORT = f"""
SELECT metric, k, row_number() OVER (ORDER BY k, metric_no)::INT AS line_no, metric_value,
       printf('%s@%d: %.4f', metric, k, metric_value) AS line_text
FROM (
    SELECT k, unnest(range(4)) AS metric_no,
           unnest(['Precision', 'Recall', 'NDCG', 'MAP']) AS metric,
           unnest([precision_at_k, recall_at_k, ndcg_at_k, map_at_k]) AS metric_value
    FROM ({MEAN_METRICS})
)
"""

RERANK_UPLIFT = f"""
SELECT k, count(*) AS users, avg(b.ndcg_at_k) AS ndcg_before, avg(a.ndcg_at_k) AS ndcg_after,
       avg(b.ap_at_k) AS map_before, avg(a.ap_at_k) AS map_after,
       count(*) FILTER (a.ndcg_at_k - b.ndcg_at_k > 1e-9) AS improved_users,
       count(*) FILTER (b.ndcg_at_k - a.ndcg_at_k > 1e-9) AS worsened_users
FROM ({_SELECTION_METRICS}) b JOIN ({USER_METRICS}) a USING (user_id, k) GROUP BY k
"""

SEGMENT_METRICS = f"""
SELECT coalesce(degree, '-1_missing') AS segment, k, {_METRIC_AVERAGES}
FROM ({USER_METRICS}) LEFT JOIN (
    SELECT user_id, arg_min(coalesce(user_active_degree, 'nan'), row_id) AS degree
    FROM user_profiles GROUP BY user_id
) USING (user_id)
GROUP BY segment, k
"""

LIST_COVERAGE = f"""
SELECT k, sum(filled)::BIGINT AS slots, count(*) AS videos,
       count(*) / (SELECT count(DISTINCT video_id) FROM test_views) AS coverage,
       list_sum(max(filled, 10)) / sum(filled) AS top_10_share,
       sum(if(select_score = 0, filled, 0)) / sum(filled) AS cold_share
FROM (
    SELECT k, video_id, select_score, count(*) AS filled
    FROM ({SELECTED_CANDIDATES}) JOIN ({_CUTOFFS}) ON select_rank <= k GROUP BY ALL
)
GROUP BY k
"""

_RANK_SUM_AUC_TEMPLATE = """
SELECT '#' AS scorer, count(*) FILTER (liked = 1) AS positives,
       count(*) FILTER (liked = 0) AS negatives,
       (sum(liked * mid_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
           AS auc
FROM (
    SELECT liked, (rank() OVER (ORDER BY #) + count(*) OVER (ORDER BY #)) / 2 AS mid_rank
    FROM scored
)
"""

VALIDATION_AUC = f"""
WITH parsed AS ({PARSED_VIEWS}), scored AS (
    SELECT liked, coalesce(n, 0) AS views, coalesce(rate, 0) AS like_rate
    FROM parsed LEFT JOIN (
        SELECT video_id, count(*) AS n, sum(liked) / count(*) AS rate
        FROM parsed WHERE log_name = 'train' GROUP BY video_id
    ) USING (video_id)
    WHERE log_name = 'test'
)
{expand_template(_RANK_SUM_AUC_TEMPLATE, ["views", "like_rate"], " UNION ALL ")}
"""

_MAE_TEMPLATE = """
SELECT '#' AS predictor, count(*) AS row_count, avg(abs(coalesce(#, 0) - actual)) AS mae
FROM predicted
"""

VALIDATION_MAE = f"""
WITH prepared AS (SELECT *, watch_ratio_clipped AS actual FROM ({PREPARED_INTERACTIONS})),
train AS (SELECT * FROM prepared WHERE log_name = 'train'),
predicted AS (
    SELECT actual,
           (SELECT avg(actual) FROM train WHERE video_id = test.video_id) AS video_mean,
           (SELECT avg(actual) FROM train WHERE user_id = test.user_id) AS user_mean,
           (SELECT median(actual) FROM train) AS constant_median
    FROM prepared test WHERE log_name = 'test'
)
{expand_template(_MAE_TEMPLATE, ["video_mean", "user_mean", "constant_median"], " UNION ALL ")}
"""

POPULAR_UNSEEN = """
SELECT user_id, unnest(range(1, len(best) + 1))::INT AS pos, unnest(best, recursive := true)
FROM (
    SELECT user_id, (
        SELECT list({'video_id': video_id, 'views': views} ORDER BY views DESC, video_id)[:10]
        FROM (SELECT video_id, count(*) AS views FROM train_views GROUP BY video_id)
        WHERE video_id NOT IN (SELECT video_id FROM train_views WHERE user_id = users.user_id)
    ) AS best
    FROM (
        SELECT user_id FROM train_views UNION SELECT user_id FROM test_views
        UNION SELECT user_id FROM user_profiles WHERE user_id IS NOT NULL
    ) users
)
"""
