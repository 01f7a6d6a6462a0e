"""Tests for exactly-once streaming results across restarts and out-of-order input."""

from contextlib import contextmanager
from functools import partial
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from reelrank.queries import features_sql, logs_sql, streams_sql
from reelrank.sources.batch_store import BatchStore
from reelrank.sources.data_folder import DataFolder
from reelrank.streaming import aggregates, serving
from reelrank.streaming.job import replay_as_stream
from tests.support import (
    assert_same_rows,
    configured,
    run_sql,
    stopped_before_commit,
    collect_sorted_tuples,
)


@contextmanager
def stopped_after_commit():
    """Fail a stream after the sink commits a batch but before Spark checkpoints the commit."""
    original_commit = BatchStore.commit

    def commit_and_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise InterruptedError("stopped")

    with mock.patch.object(BatchStore, "commit", commit_and_fail):
        with pytest.raises(StreamingQueryException, match="stopped"):
            yield


def run_with_two_restarts(make_job, append_batch, df, order_col):
    """Append the rows as three batches in reverse order, failing the job during the first two."""
    lower_cutoff, upper_cutoff = df.approxQuantile(order_col, [1 / 3, 2 / 3], 0)
    append_batch(df.filter(F.col(order_col) > upper_cutoff))
    job = make_job()
    with stopped_after_commit():
        job.catch_up()
    append_batch(
        df.filter(
            (F.col(order_col) > lower_cutoff) & (F.col(order_col) <= upper_cutoff)
        )
    )
    with stopped_before_commit():
        make_job().catch_up()
    append_batch(df.filter(F.col(order_col) <= lower_cutoff))
    return make_job().catch_up()


@pytest.mark.parametrize(
    ("job", "source", "statement"),
    [
        (aggregates.video_popularity_job, "train_views", logs_sql.VIDEO_POPULARITY),
        (
            aggregates.user_activity_job,
            "train_views",
            streams_sql.USER_ACTIVITY_AND_LAST_VIEW,
        ),
        (aggregates.daily_summary_job, "video_daily", features_sql.DAILY_SUMMARY),
        (
            aggregates.hourly_engagement_job,
            "train_views",
            streams_sql.HOURLY_ENGAGEMENT,
        ),
        (serving.confidence_job, "test_views", streams_sql.UPDATED_CONFIDENCE),
        (serving.top_candidates_job, "test_views", streams_sql.TOP_TEN_LISTS),
    ],
    ids=["popularity", "activity", "daily", "hourly", "confidence", "top ten"],
)
def test_recovers_on_restart(
    spark, awkward_folder, tmp_path, monkeypatch, job, source, statement
):
    monkeypatch.setattr("reelrank.sources.batch_store.MAX_LIVE_BATCHES", 2)
    data = DataFolder(spark, awkward_folder)
    source_df = getattr(data, source)
    input_path = str(tmp_path / "arrivals")
    if source == "test_views":
        job = partial(job, train_log=data.train_views)

    def make_job():
        stream_df = spark.readStream.schema(source_df.schema).parquet(input_path)
        return job(stream_df, folder=str(tmp_path / "table"))

    def append_batch(batch_df):
        batch_df.write.mode("append").parquet(input_path)

    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        result_df = run_with_two_restarts(make_job, append_batch, source_df, "row_id")
    expected = run_sql(statement, awkward_folder)
    assert_same_rows(result_df.select(*expected.column_names), expected)


def test_state_store_has_one_row_per_user_video_pair_and_one_per_video(spark, tmp_path):
    views_df = spark.range(3000).selectExpr(
        "id AS row_id", "id % 5 AS user_id", "id % 2 AS video_id"
    )
    job = aggregates.video_popularity_job(
        replay_as_stream(views_df, str(tmp_path)), str(tmp_path / "table")
    )
    query = job.writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert sorted(
        state.numRowsTotal for state in query.lastProgress.stateOperators
    ) == [2, 10]
    assert collect_sorted_tuples(job.read()) == [(0, 1500, 5), (1, 1500, 5)]
