"""Tests for audits and reports on a small synthetic dataset with hand-computed results.

In the training set, video 1 has three views with a mean watch ratio of 0.5, and video 2 has two
views with a mean of 2. Video 1 therefore ranks first in candidate selection, and video 2 ranks
first after reranking. Video 3 appears only in the test set.
"""

import math

import pytest

from reelrank import cli
from reelrank.columns import CATEGORY_NAME_COLUMNS, DAILY_COUNT_COLUMNS, TEXT_COLUMNS
from reelrank.operators.metrics import compute_list_coverage, compute_rerank_uplift
from reelrank.queries import deliveries, logs, ranking
from tests.support import LOG_SCHEMA, collect_sorted_tuples

NOON_TIMESTAMP = "2024-04-01 12:00:00"
RANK_2_DISCOUNT = 1 / math.log2(3)
CAPTION_COLUMNS = ("video_id", *TEXT_COLUMNS, *CATEGORY_NAME_COLUMNS)

TRAIN_ROWS = [
    (1, 1, 1, "0.5", NOON_TIMESTAMP, 10.0),
    (2, 1, 1, "0.5", NOON_TIMESTAMP, 10.0),
    (3, 2, 1, "0.5", "noon", None),
    (4, 2, 2, "2", NOON_TIMESTAMP, math.nan),
    (5, 5, 2, "2", NOON_TIMESTAMP, 10.0),
]
TEST_ROWS = [
    (1, 1, 1, "-1", NOON_TIMESTAMP, 10.0),
    (2, 1, 2, "2", NOON_TIMESTAMP, 10.0),
    (3, 2, 1, "2", NOON_TIMESTAMP, 10.0),
    (4, 2, 2, "NA", None, 10.0),
    (5, 3, 3, "11", NOON_TIMESTAMP, 10.0),
]
TABLES = {
    "train_views": (LOG_SCHEMA, TRAIN_ROWS),
    "test_views": (LOG_SCHEMA, TEST_ROWS),
    "user_profiles": (
        "row_id long, user_id long, user_active_degree string",
        [(2, 1, "low"), (1, 1, "high"), (3, 3, None), (4, None, "low")],
    ),
    "video_captions": (
        ", ".join(["row_id long", *(f"{name} string" for name in CAPTION_COLUMNS)]),
        [(i, video, *[None] * 6) for i, video in enumerate(["1", " 1.0", "2", "two"])],
    ),
    "video_daily": (
        ", ".join(
            f"{name} long"
            for name in ("row_id", "video_id", "author_id", *DAILY_COUNT_COLUMNS)
        ),
        [(1, 1, None, *[0] * 6), (2, None, None, *[0] * 6), (3, 2, 7, *[0] * 5, None)],
    ),
    "csv_deliveries": (
        "file_id long, feed string, body string",
        [
            *[(1, "daily", "video_id,author_id\n1,\n2\n\nx,3,4\n")] * 2,
            (2, "views", "user_id,time\r\n1,\r\n"),
            (3, "ratings", "a\n1"),
            (4, "users", ""),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(table, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by_hand")
    for name, schema_and_rows in TABLES.items():
        table(*schema_and_rows).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_audit_deliveries(spark, folder):
    assert collect_sorted_tuples(deliveries.audit_deliveries(spark, folder)) == [
        (1, "daily", 2, 3, 1, 1, "", True),
        (2, "views", 1, 1, 0, 1, "video_duration,video_id,watch_ratio", False),
        (3, "ratings", 1, 1, 0, 0, "", False),
        (4, "users", 1, 0, 0, 0, "user_id", False),
    ]


def test_source_quality_report(spark, folder):
    report_rows = collect_sorted_tuples(logs.source_quality_report(spark, folder))
    assert len(report_rows) == 19
    assert [row for row in report_rows if row[-1]] == [
        ("test_views", "bad_ratio", 5, 1),
        ("test_views", "bad_time", 5, 1),
        ("test_views", "negative_ratio", 5, 1),
        ("test_views", "ratio_above_10", 5, 1),
        ("train_views", "bad_time", 5, 1),
        ("train_views", "missing_duration", 5, 2),
        ("train_views", "repeated_row", 5, 1),
        ("user_profiles", "bad_key", 4, 1),
        ("user_profiles", "repeated_key", 4, 1),
        ("video_captions", "bad_key", 4, 1),
        ("video_captions", "repeated_key", 4, 1),
        ("video_daily", "bad_key", 3, 1),
        ("video_daily", "missing_author", 3, 2),
        ("video_daily", "missing_counter", 3, 1),
    ]


def test_cold_start_coverage(spark, folder):
    assert collect_sorted_tuples(logs.cold_start_coverage(spark, folder)) == [
        (False, False, True, False, 1, 1, 1, 1.0),
        (True, True, False, True, 2, 1, 2, 0.5),
        (True, True, True, True, 2, 1, 2, 0.5),
    ]


def test_recommendation_coverage(spark, folder):
    assert collect_sorted_tuples(ranking.recommendation_coverage(spark, folder))[0] == (
        10,
        5,
        3,
        1.0,
        1.0,
        0.2,
    )


def test_coverage_with_unrecommended_videos_and_skewed_exposure(table):
    rows = [(video, 1 + video // 11, video % 2) for video in [0, 0, *range(12)]]
    selected_df = table("video_id long, select_rank int, views long", rows)
    candidates_df = table("video_id long", [(video,) for video in [0, *range(20)]])
    assert collect_sorted_tuples(
        compute_list_coverage(selected_df, candidates_df, "views", [1, 2])
    ) == [
        (1, 13, 11, 11 / 20, 12 / 13, 8 / 13),
        (2, 14, 12, 12 / 20, 12 / 14, 8 / 14),
    ]


def test_rerank_uplift_counts_improved_and_degraded_users(spark, folder):
    ndcg = (2 + RANK_2_DISCOUNT) / 3
    average_precision = 2.5 / 3
    expected = (10, 3, ndcg, ndcg, average_precision, average_precision, 1, 1)
    assert collect_sorted_tuples(ranking.rerank_uplift(spark, folder))[
        0
    ] == pytest.approx(expected)


def test_rerank_uplift_distinguishes_before_and_after_metrics(table):
    schema = "user_id long, k int, ndcg_at_k double, ap_at_k double"
    before_df = table(schema, [(1, 10, 0.5, 0.25), (2, 10, 0.5, 0.25)])
    after_df = table(schema, [(1, 10, 1.0, 1.0), (2, 10, 0.5, 0.25)])
    assert collect_sorted_tuples(compute_rerank_uplift(before_df, after_df)) == [
        (10, 2, 0.5, 0.75, 0.25, 0.625, 1, 0)
    ]


def test_metrics_by_segment(spark, folder):
    assert collect_sorted_tuples(
        ranking.metrics_by_user_segment(spark, folder).filter("k = 10")
    ) == [
        ("-1_missing", 10, 1, 0.5, 1.0, pytest.approx(RANK_2_DISCOUNT), 0.5),
        ("high", 10, 1, 0.5, 1.0, 1.0, 1.0),
        ("nan", 10, 1, 1.0, 1.0, 1.0, 1.0),
    ]


def test_rerunning_query_with_same_output_is_idempotent(spark, folder, tmp_path):
    for _ in range(2):
        cli.main(
            ["query", "ingest_daily_files", "--data", folder, "--output", str(tmp_path)]
        )
    assert [path.name for path in (tmp_path / "table" / "records").iterdir()] == [
        "batch=1"
    ]
    assert spark.read.parquet(f"{tmp_path}/results/ingest_daily_files").count() == 3
